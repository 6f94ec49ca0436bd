"""Token ids in flat binary files that training jobs map into memory.

The documents are dealt into shards by ranges of their ids.  Each task writes three files for
its shard: the ids of all its documents one after another as unsigned numbers (two bytes each if
the vocabulary allows it, otherwise four), the place of each document's first id as 64-bit numbers
with the shard's length as the last, and the documents' own ids as an Arrow file.  A shard's
base, the number of ids in all shards before it, comes from the sums of the shards' lengths.

The folder can be in any store that Arrow reaches; files in a mounted folder are mapped
into memory when read.  A task that is run again writes new files, and the index names
only those of the attempt that succeeded.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cartwheel.llm.encoding import encoder
from cartwheel.session import written

SHARD = "shard int, name string, kind string, documents long, tokens long"
#: Documents that are encoded, or read back, at a time.
DOCUMENTS = 500


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1,
) -> DataFrame:
    """Write the ids of all documents in ascending order of ``id_col``; returns the index of the shards.

    Each document ends with ``end_id``, which is all that a null or empty text gives.  Null ids
    come first; rows that share their id follow each other by a hash of their text.  The index
    has a row per shard: ``shard, name, kind`` (how numbers are stored)``, documents, tokens, base``.  No rows give no shards.
    """
    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text")]
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    dealt = picked.repartitionByRange(*order).sortWithinPartitions(*order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        if (first := next(batches, None)) is None:
            return
        known = encoder(tokenizer_file)
        kind = "<u2" if max(known.largest_id, end_id) < 1 << 16 else "<u4"
        end = np.array([end_id], dtype="<u4").tobytes()
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}"
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        starts = [np.zeros(1, dtype="<u8")]
        with (
            store.open_output_stream(f"{root}/{name}.ids") as ids,
            store.open_output_stream(f"{root}/{name}.documents.arrow") as file,
            pa.ipc.new_file(file, pa.schema([("doc_id", first.schema.field(0).type)])) as documents,
        ):
            for batch in chain([first], batches):
                for at in range(0, batch.num_rows, DOCUMENTS):
                    rows = batch.slice(at, DOCUMENTS)
                    coded = [data + end for data in known.encode([text or "" for text in rows.column(1).to_pylist()])]
                    ids.write(np.frombuffer(b"".join(coded), dtype="<u4").astype(kind).tobytes())
                    starts.append(starts[-1][-1] + np.cumsum([len(data) // 4 for data in coded], dtype="<u8"))
                    documents.write_batch(pa.RecordBatch.from_arrays([rows.column(0)], ["doc_id"]))
        places = np.concatenate(starts)
        with store.open_output_stream(f"{root}/{name}.starts") as file:
            file.write(places.tobytes())
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([shard], pa.int32()), "name": [name], "kind": [kind],
            "documents": [len(places) - 1], "tokens": [int(places[-1])],
        })

    shards = sorted(written(dealt.mapInArrow(write, SHARD), "token_files").collect())  # one row for each task
    bases = accumulate((s.tokens for s in shards), initial=0)
    return docs.sparkSession.createDataFrame([(*s, base) for s, base in zip(shards, bases)], f"{SHARD}, base long")


def _mapped(store: fs.FileSystem, path: str) -> pa.Buffer:
    """A file's bytes, mapped into memory if it lies in a mounted folder."""
    with pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path) as file:
        return file.read_buffer()


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files that the index ``shards`` names.

    ``start`` counts the ids of all documents before it, and ``ids`` holds little-endian unsigned
    32-bit numbers.
    """
    listed = shards.collect()
    if not listed:
        return shards.sparkSession.createDataFrame([], "doc_id long, start long, n_tokens long, ids binary")
    store, root = fs.FileSystem.from_uri(folder)
    with pa.ipc.open_file(_mapped(store, f"{root}/{listed[0].name}.documents.arrow")) as file:
        id_type = from_arrow_type(file.schema.field(0).type)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            path = f"{root}/{shard['name']}"
            ids = np.frombuffer(_mapped(store, f"{path}.ids"), dtype=shard["kind"])
            starts = np.frombuffer(_mapped(store, f"{path}.starts"), dtype="<u8").astype(np.int64)
            documents = pa.ipc.open_file(_mapped(store, f"{path}.documents.arrow")).read_all().column(0)
            for at in range(0, len(documents), DOCUMENTS):
                own = documents.slice(at, DOCUMENTS).combine_chunks()
                edges = starts[at : at + len(own) + 1]
                data = ids[edges[0] : edges[-1]].astype("<u4").tobytes()
                cuts = pa.array(4 * (edges - edges[0]), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array(shard["base"] + edges[:-1]), pa.array(np.diff(edges)),
                     pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(own), [None, cuts.buffers()[1], pa.py_buffer(data)]).cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    schema = f"doc_id {id_type.simpleString()}, start long, n_tokens long, ids binary"
    return shards.repartition(len(listed)).mapInArrow(read, schema)
