"""How much the word use of a language's sources differs, with the terms that set a source apart.

Each task folds whole documents into stripes, one per language and term: in how many documents
and how often each source uses it.  Stripes are handed on when they fill a task's memory and at
its end, and added up by language and term.  Every merged stripe then gives its share of the
divergence between each two sources, and the terms that a source uses more than its language.

Shares are whole billionths, smoothed by one occurrence for each term: ``1 + floor(10^9 (count +
1) / (all + terms))``.  The divergence of a share p from q is ``floor((p - q)^2 / q)``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import written


#: A term in UTF-8: letters, and any characters beyond ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Cells of stripes that a task holds before it hands them on, about 100 bytes each.
HELD_CELLS = 2_000_000


class Numbered(dict):
    """Keys to numbers, given in the order in which they first appear."""

    def __missing__(self, key) -> int:
        number = self[key] = len(self)
        return number


def _added_up(cells: list[np.ndarray]) -> np.ndarray:
    """Rows of cell, documents and count, with one row for each cell."""
    rows = np.concatenate(cells, axis=1)
    rows = rows[:, np.argsort(rows[0], kind="stable")]
    first = np.flatnonzero(np.diff(rows[0], prepend=-1))
    return np.stack([rows[0, first], *np.add.reduceat(rows[1:], first, axis=1)]) if len(first) else rows


def term_stripes(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang, term, docs, sources`` with the count of each source in ``sources``.

    The empty term is in every document once, so that sources without terms are not lost.
    """
    picked = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (lang, source, text)])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, groups, held, size = Numbered(), Numbered(), [], 0
        for batch in batches:
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            found = [[b"", *TERM.findall(t.lower())] for t in texts]  # bytes: only A-Z change their case
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            of = np.fromiter(map(groups.__getitem__, zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())), np.int64, len(found))
            term = np.fromiter(map(terms.__getitem__, chain.from_iterable(found)), np.int64, sizes.sum())
            used, count = np.unique(np.repeat(np.arange(len(found)), sizes) << 32 | term, return_counts=True)
            held.append(_added_up([np.stack([of[used >> 32] << 32 | used & 0xFFFFFFFF, np.ones_like(count), count])]))
            size += held[-1].shape[1]
            if size > HELD_CELLS:
                held = [_added_up(held)]
                size = held[0].shape[1]
                if size > HELD_CELLS // 2:
                    yield from _cells(terms, groups, held[0])
                    terms, groups, held, size = Numbered(), Numbered(), [], 0
        if held:
            yield from _cells(terms, groups, _added_up(held))

    # A stripe is handed on in one row for each source, so that merging it is a plain sum.
    cells = picked.mapInArrow(fold, "lang string, term string, source string, docs long, count long")
    merged = cells.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))
    return merged.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("sources"))


def _cells(terms: Numbered, groups: Numbered, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    words = pa.array(list(terms), pa.binary()).cast(pa.string())
    langs, sources = (pa.array(x, pa.string()) for x in zip(*groups))
    for at in range(0, rows.shape[1], 50_000):
        cell, docs, count = rows[:, at : at + 50_000]
        of, term = pa.array(cell >> 32), pa.array(cell & 0xFFFFFFFF)
        yield pa.RecordBatch.from_arrays(
            [langs.take(of), words.take(term), sources.take(of), pa.array(docs), pa.array(count)],
            ["lang", "term", "source", "docs", "count"],
        )


def shares(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10^9 (count + 1) / total)``, exact for totals up to 9 * 10^15."""
    rest, share = count + 1, np.int64(0)
    for _ in range(3):  # three digits at a time, so that no product outgrows 64 bits
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return 1 + share


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, **columns: str) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` has the divergence from each other source, summed over the terms in at least
    ``min_docs`` documents of the language.  Part ``term`` has the ``top_terms`` terms by which
    the source differs most among those it uses more than its language does.  Nulls count as
    empty text.  No rows give no rows.  The result has a row for each pair of sources; their
    totals are therefore few enough for every task to hold.
    """
    stripes = written(term_stripes(docs, **columns).where((F.col("docs") >= min_docs) | (F.col("term") == "")), "source_audit")
    real = F.col("term") != ""
    kept = {r.lang: r.n for r in stripes.groupBy("lang").agg(F.count(F.when(real, 1)).alias("n")).collect()}
    groups = stripes.select("lang", "term", F.inline("sources")).groupBy("lang", "source").agg(
        F.coalesce(F.sum(F.when(real, F.col("count"))), F.lit(0)).alias("total"))
    totals: dict[str, dict[str, int]] = {lang: {} for lang in kept}
    for r in sorted(groups.collect()):
        totals[r.lang][r.source] = r.total

    def diverge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for block in _blocks(batches, 1 + 4_000_000 // max(map(len, totals.values()), default=1)):
            for lang in pc.unique(block["lang"]).to_pylist():
                names = pa.array(totals[lang])
                all_of = np.array([*totals[lang].values(), sum(totals[lang].values())], dtype=np.int64) + kept[lang]
                own = block.filter(pc.equal(block["lang"], lang)).combine_chunks()
                cells = own["sources"].combine_chunks()
                place = pc.index_in(cells.flatten().field("source"), names).to_numpy()
                counts = np.zeros((len(own), len(names) + 1), dtype=np.int64)
                counts[np.repeat(np.arange(len(own)), pc.list_value_length(cells).to_numpy()), place] = cells.flatten().field("count").to_numpy()
                counts[:, -1] = counts.sum(axis=1)
                share = shares(counts, all_of)
                apart = np.stack([((share[:, :-1] - q) ** 2 // q).sum(axis=0) for q in share.T[:-1, :, None]], axis=1)
                sums[lang] = sums.get(lang, 0) + apart
                q = share[:, -1:]
                value = np.where((counts[:, :-1] > 0) & (share[:, :-1] > q), (share[:, :-1] - q) ** 2 // q, -1)
                if len(own) > top_terms:  # a block's best terms of each source, and all that tie with the last
                    value[value < np.partition(value, -top_terms, axis=0)[-top_terms]] = -1
                term, source = np.nonzero(value >= 0)
                yield _rows(lang, names.take(pa.array(source)), "term", own["term"].combine_chunks().take(pa.array(term)), value[term, source])
        for lang, apart in sums.items():
            names, n = pa.array(totals[lang]), len(totals[lang])
            for at in range(n):
                yield _rows(lang, pa.array([names[at].as_py()] * n), "pair", names, apart[at])

    emitted = stripes.where(real).mapInArrow(diverge, "lang string, source string, part string, item string, value long")
    named = written(groups.select("lang", "source"), "source_audit")
    pairs = named.join(named.withColumnRenamed("source", "item"), "lang")  # languages without terms have pairs too
    every = emitted.unionByName(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")))
    summed = every.where((F.col("part") == "term") | (F.col("source") != F.col("item"))).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def _rows(lang: str, source: pa.Array, part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
    same = [pa.repeat(pa.scalar(x, pa.string()), len(item)) for x in (lang, part)]
    return pa.RecordBatch.from_arrays([same[0], source, same[1], item, pa.array(value)], ["lang", "source", "part", "item", "value"])


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches joined to tables of at least ``rows`` rows, the last one excepted."""
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)
