"""Near-duplicate detection with SimHash fingerprints and a Gray-ordered hierarchical index.

A fingerprint is 64 bits; two documents are linked when their fingerprints
differ in at most ``max_bits`` bits, and linked documents form groups.

Finding the links:

1. Equal fingerprints are collapsed, so a group of copies counts once however large.
2. The 64 bits are cut into ``max_bits + 2`` blocks.  Two fingerprints within
   ``max_bits`` agree on at least two whole blocks, so for every pair of blocks the
   fingerprints are dealt out by the bits of that pair and only meet inside a bucket.
3. Inside a bucket the fingerprints are sorted by Gray rank, which puts those with
   long common bit patterns side by side.  Runs of neighbours become nodes of an
   index, runs of nodes become upper nodes; a node keeps the bits that all its
   members share and its parent does not have.  A search walks down, adds up the
   differences to the patterns on its path, and drops a whole node once they pass
   ``max_bits``.  It takes a whole node as linked when even the bits not shared
   could not pass the limit.
4. A bucket reports a spanning forest of its links, at most one row for each
   member, and the forests of all buckets are joined into groups.

A bucket with more than ``cell_rows`` members is cut into parts that are compared
pair by pair in separate tasks, so that no bucket has to fit one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.components import connected_components
from cartwheel.session import written

#: Members of an index node.
FANOUT = 16
#: (fingerprint, node) pairs that are tested at once; bounds the memory of a search.
FRONTIER = 1 << 20


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of one text, as an unsigned number.

    Words are separated by ASCII white space and A-Z counts as a-z.  A bit is set
    when more than half of the shingles' XXH64 hashes (seed 42) have it set.  A text
    with fewer words than a shingle is one shingle; without words, or null, it gets 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``doc_id, fp``: one row per input row, the fingerprint as a signed 64-bit number."""

    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in batch], dtype=np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), F.pandas_udf(hashed, "long")(F.col(text_col)).alias("fp"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 4, max_bits: int = 4, cell_rows: int = 20_000,
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the smallest
    document id that can be reached over links, the row's own included.  Repeated
    rows and repeated ids are kept as they come.  Null and empty texts share the
    fingerprint 0 and are linked like any other.  Null ids stay null and take the id
    of their group; a group of null ids alone has a null id.  No rows give no rows.
    """
    prints = written(simhash_fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    members = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(hamming_links(members.select("fp"), max_bits, cell_rows), "simhash")
    labelled = members.join(groups, members.fp == groups.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = labelled.join(smallest, "component").select("fp", "component_id")
    return prints.join(by_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def hamming_links(prints: DataFrame, max_bits: int = 4, cell_rows: int = 20_000) -> DataFrame:
    """Edges ``a, b`` that connect exactly the fingerprints within reach of ``max_bits`` steps.

    ``prints(fp)`` holds distinct signed 64-bit numbers.  The edges are a spanning
    forest per bucket, not all pairs: their components are those of all links.
    """
    keyed = _bucketed(prints, max_bits)
    hot = keyed.groupBy("pair", "common").count().where(F.col("count") > cell_rows).select(
        "pair", "common", F.ceil(F.col("count") / cell_rows).cast("int").alias("parts")
    )
    # A member of part p of k meets every part q: cell (min(p, q), max(p, q)).
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    cells = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                    lambda q: F.least(part, q) * F.col("parts") + F.greatest(part, q))
    )
    dealt = keyed.join(hot, ["pair", "common"], "left").select("pair", "common", F.explode(cells).alias("cell"), "fp")
    grouped = dealt.repartition("pair", "common", "cell").withColumn("gray", _gray_rank(F.col("fp"))).sortWithinPartitions(
        "pair", "common", "cell", "gray"
    ).drop("gray")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, fps in _whole_buckets(batches):
            a, b = bucket_forest(keys, fps, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return grouped.mapInArrow(linked, "a long, b long")


def _bucketed(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint once for every pair of blocks, with the bits of those two blocks."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    masks = [((1 << int(hi)) - (1 << int(lo))) for lo, hi in zip(edges, edges[1:])]
    pairs = [int(np.uint64(x | y).view(np.int64)) for x, y in combinations(masks, 2)]
    rows = F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(F.lit(m)).alias("common")) for i, m in enumerate(pairs)
    ])
    return prints.select("fp", F.inline(rows))


def _gray_rank(fp):
    """The place of a bit pattern in the reflected Gray sequence: every bit xor all higher ones."""
    for shift in (1, 2, 4, 8, 16, 32):
        fp = fp.bitwiseXOR(F.shiftrightunsigned(fp, shift))
    return fp


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted rows as (bucket number, fingerprint) arrays that never cut a bucket."""
    kept: list[np.ndarray] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([np.asarray(batch.column(i)).astype(np.int64) for i in range(4)])
        new = np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(axis=0)) + 1
        if kept and (kept[-1][:3, -1] != rows[:3, 0]).any():
            yield _numbered(kept)
            kept = []
        if len(new):
            yield _numbered([*kept, rows[:, : new[-1]]])
            kept = [rows[:, new[-1] :]]
        else:
            kept.append(rows)
    if kept:
        yield _numbered(kept)


def _numbered(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.concatenate(parts, axis=1)
    starts = np.r_[True, (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)]
    return np.cumsum(starts) - 1, rows[3].view(np.uint64)


def bucket_forest(bucket: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links within each bucket; rows come sorted by bucket and Gray rank."""
    sizes = np.bincount(bucket)
    many = sizes[bucket] > 1
    bucket, fps = np.unique(bucket[many], return_inverse=True)[1], fps[many]
    if not len(fps):
        return fps, fps
    index = _GrayIndex(bucket, fps)
    root = np.arange(len(fps))
    # A few rows from everywhere first: they join the dense regions, which later searches then skip.
    for first, step in ((0, 64), (32, 64), (16, 32), (8, 16), (4, 8), (2, 4), (1, 2)):
        _hook(root, *index.search(np.arange(first, len(fps), step), max_bits, root))
    child = np.flatnonzero(root != np.arange(len(fps)))
    return fps[child], fps[root[child]]


def _hook(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each linked pair (a, b) in place; every root is its tree's smallest row."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root[:] = root[root]


class _GrayIndex:
    """Nodes over runs of Gray-ordered fingerprints, level by level, each within one bucket."""

    def __init__(self, bucket: np.ndarray, fps: np.ndarray):
        full = np.full(len(fps), ~np.uint64(0))
        #: Per level, lowest first: shared bits, which bits are shared, first row, first child.
        self.fps, self.levels = fps, [{"ones": fps, "mask": full, "row": np.arange(len(fps)), "child": None}]
        owner, both, either = bucket, fps, fps
        while True:
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            place = np.arange(len(owner)) - np.repeat(first, np.diff(np.r_[first, len(owner)]))
            starts = np.flatnonzero(place % FANOUT == 0)
            both, either = np.bitwise_and.reduceat(both, starts), np.bitwise_or.reduceat(either, starts)
            below = self.levels[-1]
            self.levels.append({"ones": both, "mask": ~(both ^ either), "row": below["row"][starts], "child": np.r_[starts, len(owner)]})
            owner = owner[starts]
            if len(np.unique(owner)) == len(owner) or len(self.levels) > 5:
                break
        for upper, lower in zip(self.levels[:0:-1], self.levels[-2::-1]):
            parent = np.repeat(np.arange(len(upper["child"]) - 1), np.diff(upper["child"]))
            lower["own"] = lower["mask"] & ~upper["mask"][parent]  # bits that the parent does not have
        self.levels[-1]["own"] = self.levels[-1]["mask"]
        tops = np.searchsorted(owner, np.arange(bucket[-1] + 2))
        self.top_from, self.tops_of = tops[:-1][bucket], np.diff(tops)[bucket]

    def search(self, rows: np.ndarray, max_bits: int, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links of the given rows to rows of their bucket, without those that are joined already."""
        found = [(rows[:0], rows[:0])]
        joined = self._joined(root)
        query, node = _spread(rows, self.top_from[rows], self.tops_of[rows])
        stack = [(len(self.levels) - 1, query, node, np.zeros(len(query), dtype=np.uint8))]
        while stack:
            depth, query, node, apart = stack.pop()
            level = self.levels[depth]
            apart = apart + np.bitwise_count((self.fps[query] ^ level["ones"][node]) & level["own"][node])
            near = (apart <= max_bits) & (joined[depth][node] != root[query])
            query, node, apart = query[near], node[near], apart[near]
            # Even if all bits that the members do not share differed, they would all be linked.
            whole = apart + np.bitwise_count(~level["mask"][node]) <= max_bits
            a, b = query[whole], level["row"][node[whole]]
            new = root[a] != root[b]
            found.append((a[new], b[new]))
            query, node, apart = query[~whole], node[~whole], apart[~whole]
            for at in range(0, len(query), FRONTIER // FANOUT):
                part = slice(at, at + FRONTIER // FANOUT)
                first, n = level["child"][node[part]], level["child"][node[part] + 1] - level["child"][node[part]]
                below_query, below_node = _spread(query[part], first, n)
                stack.append((depth - 1, below_query, below_node, np.repeat(apart[part], n)))
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])

    def _joined(self, root: np.ndarray) -> list[np.ndarray]:
        """Per level, the tree that holds all members of a node, or -1 if they are in several."""
        out = [root]
        for level in self.levels[1:]:
            starts, below = level["child"][:-1], out[-1]
            low, high = np.minimum.reduceat(below, starts), np.maximum.reduceat(below, starts)
            out.append(np.where(low == high, low, -1))
        return out


def _spread(rows: np.ndarray, first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row once for every number from ``first`` to ``first + n - 1``."""
    offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(rows, n), np.repeat(first, n) + offset
