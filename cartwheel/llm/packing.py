"""Pack tokenized documents into training sequences of fixed length with little padding.

A document's ids are cut at multiples of the sequence length.  The full pieces are
sequences of their own; the shorter rests are dealt at random into groups, and each
group is packed by itself with first-fit decreasing: the longest rest goes first, into
the first sequence with room for it.  A tournament tree over the free room of the open
sequences finds that sequence in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.encoding import encoder
from cartwheel.session import written

PIECE = "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, ids binary"


def token_pieces(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
    sequence_tokens: int = 2048, end_id: int = 1, with_ids: bool = True,
) -> DataFrame:
    """Each document's ids, ended by ``end_id`` and cut at multiples of ``sequence_tokens``.

    ``ids`` holds little-endian unsigned 32-bit numbers (null without ``with_ids``) and
    ``ids_crc32`` their checksum.  A null or empty text is the end id alone.
    """
    end, width = np.array([end_id], dtype="<u4").tobytes(), 4 * sequence_tokens
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = PIECE.format(id=picked.schema["doc_id"].dataType.simpleString())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # the ids of few documents at a time
                rows = batch.slice(at, 500)
                source, start, length, crc, total, ids = [], [], [], [], [], []
                for i, data in enumerate(encode([text or "" for text in rows.column(1).to_pylist()])):
                    data += end
                    for a in range(0, len(data), width):
                        piece = data[a : a + width]
                        source.append(i)
                        start.append(a // 4)
                        length.append(len(piece) // 4)
                        crc.append(zlib.crc32(piece))
                        total.append(len(data) // 4)
                        ids.append(piece if with_ids else None)
                longs = [pa.array(x, pa.int64()) for x in (start, length, crc, total)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(source, pa.int64())), *longs, pa.array(ids, pa.binary())],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"],
                )

    return picked.mapInArrow(cut, schema)


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each length; equal lengths keep their order.

    The tree's leaves are the bins' free room and each inner node is the larger of its
    two children, so the walk from the root to the first leaf with enough room only
    looks at one path.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [room] * (2 * leaves)
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, room - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
    sequence_tokens: int = 2048, end_id: int = 1, group_pieces: int = 8192, with_ids: bool = True,
) -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset``.

    Returns the columns of ``token_pieces`` and the place.  Each row of ``docs`` is a
    document of its own, repeated rows and ids included; null ids stay null.  No rows
    give no rows.  A group holds about ``group_pieces`` rests, whatever the input's size.
    Only the rests' lengths are packed; their ids, which take far more memory, join the places found.
    """
    cut = token_pieces(docs, tokenizer_file, id_col, text_col, sequence_tokens, end_id, with_ids)
    pieces = written(cut.withColumn("piece", F.monotonically_increasing_id()), "packing")
    full, rests = pieces.where(F.col("length") == sequence_tokens), pieces.where(F.col("length") < sequence_tokens)
    groups = -(-rests.count() // group_pieces)
    grouped = rests.select("piece", "length", F.pmod(F.xxhash64("piece"), F.lit(max(1, groups))).alias("pack"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece", ignore_index=True)
        bins, group["offset"] = first_fit_decreasing(group["length"].to_numpy(), sequence_tokens)
        group["sequence_id"] = 2 * (group["pack"] * (1 << 32) + bins)
        return group[["piece", "sequence_id", "offset"]]

    # Full pieces get odd numbers and packed sequences even ones, so that none is given twice.
    alone = full.select(*cut.columns, (2 * F.col("piece") + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    places = grouped.groupBy("pack").applyInPandas(pack, "piece long, sequence_id long, offset long")
    # Merged, since the places grow with the input and would fill a broadcast.
    return alone.unionByName(rests.join(places.hint("merge"), "piece").select(*alone.columns))
