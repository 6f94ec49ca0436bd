"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Fitting picks all words and word beginnings that mark toxic examples and weighs them by
inverse document frequency among all documents; all words together are one more term of small weight, so
that one chance hit in a long text does not look like a short insult.  Examples with equal
vectors become one, with the share of toxic ones among them as its label.  The inverted
index keeps them in blocks, with each term's largest weight per block.  A search adds up those
maxima into a bound for every block, visits blocks from the highest bound down and stops
when no unseen block can beat the nearest examples found: the result is exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.session import written


#: Lengths of word beginnings that count as terms beside whole words, for inflected languages.
STEMS = (4, 5, 6, 7)
#: Examples in a block of the index.
BLOCK = 64
#: Words whose terms a Python worker remembers; others are looked up each time.
REMEMBERED = 300_000
WORD = re.compile(r"[^\W\d_]+")


def terms_of(word: str) -> list[str]:
    """A word's terms: itself and its beginnings, marked by a hyphen."""
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """The block-max index; its size is bounded by the numbers of terms and examples."""

    #: Place of each term; the last place, without a term, stands for all words together.
    terms: dict[str, int]
    idf: np.ndarray
    #: Row of ``weights`` for each term and block; row 0 is all zeros.
    slot: np.ndarray
    weights: np.ndarray
    #: Largest weight of each term in each block.
    bound: np.ndarray
    #: For each distinct vector its share of toxic examples, their number and one of their ids.
    labels: np.ndarray
    sizes: np.ndarray
    examples: np.ndarray
    neighbours: int = 15

    def __post_init__(self):
        self.known: dict[str, tuple[int, ...]] = {}

    def counts(self, text: str | None) -> dict[int, int]:
        """How often each term of the index occurs in the whole text; a null text has no words."""
        counts: Counter = Counter()
        words = WORD.findall((text or "").lower())
        for word, n in Counter(words).items():
            found = self.known.get(word)
            if found is None:
                found = tuple(self.terms[t] for t in terms_of(word) if t in self.terms)
                if len(self.known) < REMEMBERED:
                    self.known[word] = found
            for term in found:
                counts[term] += n
        counts[len(self.terms)] = max(1, len(words))
        return dict(sorted(counts.items()))

    def nearest(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples, best first."""
        ids, weights = _vector(counts, self.idf)
        bounds = weights @ self.bound[ids]
        order = np.argsort(-bounds, kind="stable")
        place, cosine = np.empty(0, dtype=np.int64), np.empty(0)
        at, step = 0, 2
        while at < len(order) and (len(cosine) < self.neighbours or bounds[order[at]] > cosine[-1]):
            blocks = order[at : at + step]
            found = np.einsum("t,tbe->be", weights, self.weights[self.slot[np.ix_(ids, blocks)]]).ravel()
            where = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            real = where < len(self.labels)
            place, cosine = np.r_[place, where[real]], np.r_[cosine, found[real]]
            best = np.lexsort((place, -cosine))[: self.neighbours]
            place, cosine = place[best], cosine[best]
            at, step = at + step, 2 * step
        return place, cosine

    def judge(self, text: str | None) -> tuple[float, list[int]]:
        """The toxic share of the nearest examples' votes, weighted by distance, and their ids.

        Examples of one vector vote together, as many of them as still count among the nearest.
        """
        place, cosine = self.nearest(self.counts(text))
        if not len(place):
            return 0.0, []
        sizes = self.sizes[place]
        counted = np.clip(self.neighbours - (np.cumsum(sizes) - sizes), 0, sizes)
        vote = counted / (0.05 + np.sqrt(np.maximum(0, 2 - 2 * cosine)))
        return float(vote @ self.labels[place] / vote.sum()), self.examples[place[counted > 0]].tolist()

    def score(self, text: Column | str) -> Column:
        """``struct(score, evidence)`` of a text column; evidence lists the nearest examples' ids."""

        def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                yield pd.DataFrame([self.judge(t) for t in texts], columns=["score", "evidence"])

        return F.pandas_udf(judged, "score double, evidence array<long>")(text)


def _vector(counts: dict[int, int], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms and their TF-IDF weights, scaled to unit length."""
    ids = np.fromiter(counts, dtype=np.int64, count=len(counts))
    weights = np.fromiter(counts.values(), dtype=float, count=len(counts)) * idf[ids]
    return ids, weights / np.sqrt(weights @ weights)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    max_examples: int = 20_000, min_association: float = 30.0, all_words: float = 0.01,
) -> ToxicityModel:
    """Index at most ``max_examples`` labelled documents, chosen by a hash of their id.

    ``labels(doc_id, label)`` marks toxic documents with 1.  A term is used if it is more
    frequent in toxic examples and its chi-square association with the label reaches
    ``min_association``.  ``all_words`` is the weight of a word that is no such term.  Copies of
    an example count once, or all words of one much copied toxic text would look toxic.
    Examples with a null id or label are left out.  Without examples every score is 0.
    """
    chosen = (
        labels.where("doc_id is not null and label in (0, 1)").select("doc_id", "label").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_examples)
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # At most max_examples pairs of numbers, so broadcasting them is safe at any input size.
    labelled = texts.join(F.broadcast(chosen), "doc_id").groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
    sample = written(labelled, "toxicity")
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                found[label].update({t for w in set(WORD.findall((text or "").lower())) for t in terms_of(w)})
        for label in (0, 1):
            term = pd.Series(list(found[label]), dtype=object)
            yield pd.DataFrame({"term": term, "label": label, "n": list(found[label].values())})

    a, b = F.col("toxic"), F.col("clean")
    apart = F.pow(a * (clean - b) - b * (toxic - a), 2) * (toxic + clean)
    together = (a + b) * (toxic + clean - a - b) * F.lit(float(toxic) * clean)
    picked = (
        sample.select("text", "label").mapInPandas(counted, "term string, label int, n long")
        .groupBy("term").agg(F.sum(F.col("n") * F.col("label")).cast("double").alias("toxic"),
                             F.sum(F.col("n") * (1 - F.col("label"))).cast("double").alias("clean"))
        .withColumn("association", F.when(together > 0, apart / together))
        .where((F.col("association") >= min_association) & (a * clean > b * toxic))
        .orderBy(F.desc("association"), "term").select("term").collect()
    )
    terms = {r["term"]: i for i, r in enumerate(picked)}
    idf = np.append(_inverse_frequencies(texts, terms), all_words)
    index = ToxicityModel(terms, idf, *[np.empty(0)] * 6)

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [index.counts(t) for t in batch["text"]]
            batch["ids"], batch["tf"] = [list(c) for c in counts], [list(c.values()) for c in counts]
            yield batch[["doc_id", "label", "ids", "tf"]]

    found = sample.mapInPandas(weighed, "doc_id long, label int, ids array<int>, tf array<int>").collect()
    return _indexed(index, found)


def _inverse_frequencies(texts: DataFrame, terms: dict[str, int]) -> np.ndarray:
    """Each term's inverse document frequency among all texts."""
    index = ToxicityModel(terms, *[np.empty(0)] * 7)

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(index.counts(text).keys())  # with the place of all words, which every text has
        yield pd.DataFrame({"place": list(found), "n": list(found.values())}, dtype="int64")

    counts = np.zeros(len(terms) + 1)
    for r in texts.select("text").mapInPandas(held, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        counts[r["place"]] = r["n"]
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


def _indexed(index: ToxicityModel, examples: list) -> ToxicityModel:
    """Merge examples of equal vectors and lay their weights out by term and block."""
    merged: dict[tuple, list] = {}
    for r in examples:
        ids, weights = _vector(dict(zip(r["ids"], r["tf"])), index.idf)
        group = merged.setdefault((tuple(ids.tolist()), tuple(weights.round(6).tolist())), [0, 0, r["doc_id"]])
        group[0], group[1], group[2] = group[0] + r["label"], group[1] + 1, min(group[2], r["doc_id"])
    # Examples with the same strongest term lie side by side, so that blocks differ in their maxima.
    order = sorted(merged, key=lambda v: (v[0][int(np.argmax(v[1]))], v[1][-1], v))
    slot = np.zeros((len(index.idf), -(-len(order) // BLOCK)), dtype=np.int32)
    weights = [np.zeros(BLOCK, dtype=np.float32)]
    for place, vector in enumerate(order):
        block = place // BLOCK
        for term, weight in zip(*vector):
            if not slot[term, block]:
                slot[term, block] = len(weights)
                weights.append(np.zeros(BLOCK, dtype=np.float32))
            weights[slot[term, block]][place % BLOCK] = weight
    table = np.stack(weights)
    return ToxicityModel(
        index.terms, index.idf, slot, table, table.max(axis=1)[slot],
        np.array([merged[v][0] / merged[v][1] for v in order]), np.array([merged[v][1] for v in order]),
        np.array([merged[v][2] for v in order], dtype=np.int64),
    )
