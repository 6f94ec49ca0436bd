"""Fingerprints of texts whose distance follows the edit distance.

A random walk copies a text step by step: at each step it writes the current character and a
random bit, shared by all texts and fixed by the step and the character, says whether to move on.
After an insertion or deletion two walks soon fall into step again, so texts a few edits apart give
copies that differ in few places.  The fingerprint samples places of the copy, the same ones for
texts of the same length, as one hexadecimal digit each.  Similar texts are found by banding:
samples of the digits are compared exactly, and texts that share one are verified on all digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from operator import getitem, itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a fingerprint.
DIGITS = 256
#: The walk's random bits repeat after this many steps; characters fall into so many classes.
PERIOD, CLASSES = 1024, 64
#: Texts are walked in parts of this many characters, to bound memory.
PART = 1 << 18


def _walk_table() -> list[list]:
    """For each step of the period: the step after each character class has been left, and its own number."""
    moves = np.random.default_rng(7).integers(0, 2, (PERIOD, CLASSES), dtype=np.int8)
    moves[-1] = 1  # every character is left within a period
    table: list[list] = [[None] * CLASSES + [step] for step in range(PERIOD)]
    after = [0] * CLASSES
    for step in range(PERIOD - 1, -1, -1):
        after = [(step + 1) % PERIOD if moves[step, c] else after[c] for c in range(CLASSES)]
        table[step][:CLASSES] = [table[a] for a in after]
    return table


def _sampled_steps() -> np.ndarray:
    """Row by row, the steps at which a digit's sample changes as the copy grows.

    The last one below a copy's length is uniform over the copy, and the same for
    most pairs of similar lengths.
    """
    chance = np.random.default_rng(11).random((DIGITS, 96))
    steps = np.zeros((DIGITS, 96))
    for i in range(1, 96):
        steps[:, i] = np.minimum(2.0**60, np.floor((steps[:, i - 1] + 1) / (1 - chance[:, i])))
    return np.maximum.accumulate(steps, axis=1).astype(np.int64)


WALK, SAMPLED = _walk_table(), _sampled_steps()


def fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text; a null text counts as empty."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), dtype="<u4")
    classes = ((codes * np.uint32(2654435761)) >> np.uint32(26)).astype(np.uint8).tobytes()
    state, times, clock = WALK[0], [np.zeros(1, dtype=np.int64)], 0
    for at in range(0, len(classes), PART):
        states = list(accumulate(classes[at : at + PART], getitem, initial=state))
        phases = np.fromiter(map(itemgetter(CLASSES), states), dtype=np.int64, count=len(states))
        times.append(clock + np.cumsum((np.diff(phases) - 1) % PERIOD + 1))
        state, clock = states[-1], int(times[-1][-1])
    if not clock:
        return "0" * DIGITS
    # The largest sampled step below the copy's length, and the character written there.
    step = SAMPLED[np.arange(DIGITS), (SAMPLED < clock).sum(axis=1) - 1]
    place = np.searchsorted(np.concatenate(times), step, side="right") - 1
    mixed = (step.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (codes[place].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.frombuffer(b"0123456789abcdef", dtype=np.uint8)[(mixed >> np.uint64(60)).astype(np.int64)].tobytes().decode()


def edit_fingerprint(text: Column | str) -> Column:
    """``fingerprint`` as a column."""

    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t if isinstance(t, str) else None) for t in texts], dtype=object)

    return F.pandas_udf(prints, "string")(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How much of two texts agrees, 0 to 1, from their fingerprints: equal digits, less those equal by chance."""

    def alike(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            x, y = (np.frombuffer("".join(s).encode(), dtype=np.uint8).reshape(-1, DIGITS) for s in (left, right))
            yield pd.Series(np.maximum(0.0, ((x == y).mean(axis=1) - 1 / 16) / (1 - 1 / 16)))

    return F.pandas_udf(alike, "double")(a, b)


def similar_texts(queries: DataFrame, prints: DataFrame, least: float = 0.8, bands: int = 24, band_digits: int = 10) -> DataFrame:
    """``query, fingerprint, likeness``: for each query all distinct fingerprints at least that like its own.

    ``queries(query, fingerprint)`` are searched among ``prints(fingerprint)``.  Each band is a
    random sample of digits; two texts that agree in 0.8 of all digits share one of 24 bands of
    10 with probability 0.93, and a band of unlike texts is almost never shared.  Copies are
    collapsed before the search: join the result on the fingerprint to reach the documents.
    """
    samples = [np.random.default_rng(100 + b).choice(DIGITS, band_digits, replace=False) for b in range(bands)]

    def banded(rows: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[
            F.xxhash64(F.lit(b), *[F.substring("fingerprint", int(i) + 1, 1) for i in s]) for b, s in enumerate(samples)
        ])
        return rows.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.explode(keys).alias("band"))

    pairs = banded(queries, "own").join(banded(prints, "fingerprint"), "band").select("own", "fingerprint").distinct()
    verified = pairs.withColumn("likeness", likeness("own", "fingerprint")).where(F.col("likeness") >= least)
    return queries.withColumnRenamed("fingerprint", "own").join(verified, "own").select("query", "fingerprint", "likeness")
