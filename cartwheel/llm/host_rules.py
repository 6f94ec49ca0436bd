"""Quality rules for documents, and for the hosts they come from.

A document fails by itself when it is too short or repeats itself.  The failures are counted per
host; a host's failure rate is shrunk towards the common rate with a beta prior fitted to all hosts,
so that a few bad pages do not condemn a small host, and the verdict on the host is joined back
to its documents.  Everything is built-in functions on DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.session import written


SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words in the windows that are searched for repetition.
WINDOW = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, although the body uses it many times."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the text."""

    def among(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_let(placed, covered))

    def covered(windows: Column) -> Column:
        twice = F.filter(windows, lambda w, i: (F.get(windows, i - 1)["h"] == w["h"]) | (F.get(windows, i + 1)["h"] == w["h"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words"))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda w: w["at"])), start,
            lambda found, at: F.struct(at.alias("last"), (found["words"] + F.least(F.lit(WINDOW), at - found["last"])).alias("words")),
            lambda found: found["words"],
        )

    def windows(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
        return F.when(F.size(w) <= WINDOW, F.lit(0)).otherwise(_let(hashes, among))

    return _let(words, windows)


def text_counts(text: Column) -> dict[str, Column]:
    """The counts that the rules use, by name; a null text counts as empty.

    Words are runs of anything but ASCII white space.  A line is a duplicate when it has a
    word and equals an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long"),
        "n_repeat_words": repeated_words(words).cast("long"),
    }


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    min_words: int = 10, max_repeat_percent: int = 20, max_host_rate: float = 0.5,
) -> DataFrame:
    """Counts, ``base_failed``, the host's shrunk failure rate and ``kept`` for every row.

    ``base_failed`` marks documents under ``min_words`` or with more than
    ``max_repeat_percent`` of their words in repeated windows.  A host is rejected with all its
    documents when its shrunk failure rate passes ``max_host_rate``.  Null hosts are one host.
    Repeated rows count as often as they come; no rows give no rows.
    """
    counted = docs.select(
        F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), *[c.alias(n) for n, c in text_counts(F.col(text_col)).items()]
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = written(counted.withColumn("base_failed", failed), "host_rules")
    hosts = host_rates(judged).select(F.col("host").alias("judged_host"), "host_rate")
    return (
        judged.join(hosts, F.col("host").eqNullSafe(F.col("judged_host")), "left")
        .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= max_host_rate))
        .drop("host", "judged_host")
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """``host, documents, failures, host_rate`` from ``judged(host, base_failed)``.

    The prior is the beta distribution with the mean and variance of the hosts' rates, less
    the variance that chance alone gives hosts of their sizes; where the hosts do not
    differ beyond chance it is worth a thousand documents.
    """
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    mean, variance, chance = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))).first()
    if mean is None:
        return hosts.withColumn("host_rate", F.lit(0.0))
    spread = mean * (1 - mean)
    excess = variance - spread * chance
    weight = min(1000.0, max(1.0, spread / excess - 1)) if excess > 0 else 1000.0
    return hosts.withColumn("host_rate", (F.col("failures") + weight * mean) / (F.col("documents") + weight))
