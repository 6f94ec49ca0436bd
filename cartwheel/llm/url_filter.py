"""Allow and block lists for URLs, looked up through a blocked Bloom filter.

A listed entry is a host and the start of a path; it covers the host, all its subdomains and all
longer paths.  A URL has one candidate for each of its parent domains and listed path length.
The Bloom filter drops almost all candidates that are not listed: every entry sets a few bits of
one 64-bit word, so a test reads one word.  The rest meet the list in an exact hash join, which
removes the filter's false hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 5
#: The filter has at most this many words (32 MB); a longer list only means more false hits.
MAX_WORDS = 1 << 22


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _word_and_bits(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter word of each hash, and the bits that it sets there."""
    bits = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(BITS):
        bits |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
    return ((hashes >> np.uint64(32)) % np.uint64(words)).astype(np.int64), bits


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """The filter over ``keys(key)``: words are built by the tasks and merged by Spark."""
    words = 1 << min(MAX_WORDS.bit_length() - 1, max(0, (keys.count() // 4).bit_length()))

    def built(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            word, bits = _word_and_bits(batch["hash"].to_numpy(dtype=np.int64).view(np.uint64), words)
            yield pd.DataFrame({"word": word, "bits": bits.view(np.int64)})

    merged = (
        keys.select(F.xxhash64("key").alias("hash")).mapInPandas(built, "word long, bits long")
        .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    )
    out = np.zeros(words, dtype=np.uint64)
    out[merged["word"].to_numpy(dtype=np.int64)] = merged["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return out


def judge_urls(urls: DataFrame, listed: DataFrame, id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``urls``.

    ``listed(host, path, verdict)`` holds the entries; of those that fit a URL the longest
    wins, then the one with the longer host, and ``rule`` is its host and path.  A URL that no
    entry fits, a null URL and one without ``://`` get a null rule and the verdict ``otherwise``.
    Entries with a null host or path are left out; repeated rows are judged one by one.
    """
    listed = listed.where("host is not null and path is not null").select(F.concat("host", "path").alias("key"), "host", "verdict")
    rules = listed.groupBy("key").agg(F.max_by("verdict", F.length("host")).alias("listed_verdict"), F.max(F.length("host")).alias("host_length"))
    lengths = sorted(r[0] for r in listed.select((F.length("key") - F.length("host"))).distinct().collect())
    bloom = bloom_filter(rules)

    def candidates(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in batches:
            keys, rows = [], []
            for row, (host, path) in enumerate(zip(hosts, paths)):
                starts = [path[:n] for n in lengths if n <= len(path)]
                while host:
                    keys += [host + start for start in starts]
                    rows += [row] * len(starts)
                    host = host.partition(".")[2]
            hashes = np.array([xxhash.xxh64_intdigest(k.encode("utf-8", "replace"), 42) for k in keys], dtype=np.uint64)
            word, bits = _word_and_bits(hashes, len(bloom))
            found: list[list[str]] = [[] for _ in range(len(hosts))]
            for i in np.flatnonzero(bloom[word] & bits == bits):
                found[rows[i]].append(keys[i])
            yield pd.Series(found, dtype=object)

    parts = urls.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    possible = parts.withColumn("possible", F.pandas_udf(candidates, "array<string>")("host", "path"))
    # Many URLs share their candidates: each set of them is looked up once.  Most have none and need no join.
    listed_sets = possible.where(F.size("possible") > 0)
    best = (
        listed_sets.select("possible").distinct().select("possible", F.explode("possible").alias("key"))
        .join(rules, "key").groupBy("possible")
        .agg(F.max(F.struct(F.length("key").alias("length"), "host_length", "key", "listed_verdict")).alias("best"))
        .select("possible", F.col("best.key").alias("rule"), "best.listed_verdict")
    )
    judged = listed_sets.join(best, "possible", "left").unionByName(
        possible.where(F.size("possible") == 0), allowMissingColumns=True
    )
    return judged.select("page_id", "host", "path", "rule", F.coalesce("listed_verdict", F.lit(otherwise)).alias("verdict"))
