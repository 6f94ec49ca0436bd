"""Document quality by regularised quadratic discriminant analysis.

A text is described by a few statistics, transformed to be roughly bell-shaped.  Each
class gets a mean and a covariance that is shrunk towards the pooled one and widened a
little, so that no statistic can reject a text on a tiny deviation; the score compares the two log densities, which are Mahalanobis distances under Cholesky factors computed
once when the model is fitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "log_words", "word_length", "distinct_words", "distinct_pairs", "words_per_line",
    "capitals", "digits", "stops", "symbols", "other_marks",
)

#: Ordinary words that every text is taken to have besides its own; steadies short texts.
ORDINARY = 5


def _byte_class(chars: str) -> np.ndarray:
    return np.frombuffer(chars.encode(), dtype=np.uint8)


CAPITALS, DIGITS, STOPS = _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _byte_class("0123456789"), _byte_class(".,;:?'-")
SYMBOLS, OTHER_MARKS = _byte_class("#*$%&|<>=@^~+_/\\"), _byte_class("!\"()[]{}`")


def text_statistics(text: str | None) -> list[float]:
    """The values of STATISTICS for one whole text; a null text counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    words, n_lines = data.split(), 1 + data.count(b"\n")
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    n, solid = len(words) + ORDINARY, sum(map(len, words)) + 5 * ORDINARY
    return [
        np.log1p(len(words)), np.log(solid / n), np.log((len(set(words)) + ORDINARY) / n) / np.log(2 + n),
        (len(set(zip(words, words[1:]))) + ORDINARY) / (max(0, len(words) - 1) + ORDINARY), np.log1p(len(words) / n_lines),
        *(np.sqrt(counts[group].sum() / solid) for group in (CAPITALS, DIGITS, STOPS, SYMBOLS, OTHER_MARKS)),
    ]


def statistics(text: Column | str) -> Column:
    """``text_statistics`` as an array column."""

    def described(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_statistics(t) for t in texts])

    return F.pandas_udf(described, "array<double>")(text)


@dataclass
class QualityModel:
    """Centre and scale of the statistics; means, inverse Cholesky factors and log determinants of classes 0 and 1."""

    centre: np.ndarray
    scale: np.ndarray
    means: list[np.ndarray]
    whiten: list[np.ndarray]
    log_scale: list[float]
    temper: float
    #: False if a class had no examples; every score is then 0.5.
    fitted: bool = True

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        rows = (rows - self.centre) / self.scale
        density = [
            -0.5 * (((rows - m) @ w.T) ** 2).sum(axis=1) - s for m, w, s in zip(self.means, self.whiten, self.log_scale)
        ]
        return 1 / (1 + np.exp(-np.clip((density[1] - density[0]) / self.temper, -30, 30)))

    def score(self, stats: Column | str) -> Column:
        """``scores`` of an array column of statistics."""

        def scored(rows: pd.Series) -> pd.Series:
            return pd.Series(self.scores(np.stack(rows.to_list()))) if len(rows) else pd.Series([], dtype=float)

        scored.__annotations__ = {"rows": pd.Series, "return": pd.Series}
        return F.pandas_udf(scored, "double")(stats)


def fit_quality(examples: DataFrame, shrink: float = 0.1, widen: float = 0.02, temper: float = 2.0) -> QualityModel:
    """Fit on ``examples(stats, label)``: all rows are used, as sums that Spark computes.

    ``shrink`` is the weight of the pooled covariance in each class's own, ``widen`` the
    variance added to every statistic, in units of its overall variance.  ``temper`` divides
    the log-density difference, since the statistics are not independent draws.  Both
    classes count as equally frequent.  Rows with a null in either column are left out.  If a class has no rows, every score is 0.5.
    """
    d = len(STATISTICS)
    x = [F.col("stats")[i] for i in range(d)]
    sums = {
        int(r["label"]): r
        for r in examples.where("stats is not null and label in (0, 1)").groupBy("label").agg(
            F.count(F.lit(1)).alias("n"), F.array(*[F.sum(a) for a in x]).alias("first"),
            F.array(*[F.sum(x[i] * x[j]) for i in range(d) for j in range(i, d)]).alias("second"),
        ).collect()
    }
    if len(sums) < 2:
        return QualityModel(np.zeros(d), np.ones(d), [np.zeros(d)] * 2, [np.eye(d)] * 2, [0.0, 0.0], temper, fitted=False)
    means, spreads = [], []
    for label in (0, 1):
        n, square = sums[label]["n"], np.zeros((d, d))
        square[np.triu_indices(d)] = sums[label]["second"]
        square = np.triu(square) + np.triu(square, 1).T
        means.append(np.array(sums[label]["first"]) / n)
        spreads.append(square / n - np.outer(means[-1], means[-1]))
    share = sums[1]["n"] / (sums[0]["n"] + sums[1]["n"])
    centre = (1 - share) * means[0] + share * means[1]
    apart = means[1] - means[0]
    variance = (1 - share) * np.diag(spreads[0]) + share * np.diag(spreads[1]) + share * (1 - share) * apart**2
    scale = np.sqrt(np.maximum(variance, 1e-9))
    spreads = [s / np.outer(scale, scale) for s in spreads]
    common = shrink * (spreads[0] + spreads[1]) / 2 + widen * np.eye(d)
    factors = [np.linalg.cholesky((1 - shrink) * s + common) for s in spreads]
    return QualityModel(
        centre, scale, [(m - centre) / scale for m in means], [np.linalg.inv(f) for f in factors],
        [float(np.log(np.diag(f)).sum()) for f in factors], temper,
    )
