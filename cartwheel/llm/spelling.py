"""Group the spelling variants of a corpus: words one letter apart, led by the most frequent one.

One edit can touch only one of two bigrams that don't overlap.  Each word therefore gets two such
pivots, and any word that is one edit away still has one of them.  Which bigrams may be pivots
follows from a common order, rare ones first: of two words, the one whose first few bigrams end
earlier in that order has its pivots among the first few of the other.  An index of every word's
first bigrams is thus enough to find all partners.

The edit lies on one side of a pivot that it leaves alone, so the letters on the other side are
equal and the pivot's distance from that end is too.  The index is keyed by those letters, pivot
included, and by the word's length.  What it finds is verified by edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import written


#: Runs of the letters A-Z and the code points U+00C0 to U+00FF, in Latin-1.
WORD = re.compile(rb"[a-z\xc0-\xff]+")
#: Different words that a task counts before it hands them on, about 150 bytes each.
HELD_WORDS = 1_000_000


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = 5) -> DataFrame:
    """``word, n`` of all words with ``min_letters`` or more, A-Z in lower case; null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(WORD.findall((text or "").encode("latin-1", "replace").lower()))  # bytes: only A-Z change
            if len(found) > HELD_WORDS:
                yield from _counted(found, min_letters)
                found.clear()
        yield from _counted(found, min_letters)

    return docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(found: Counter[bytes], min_letters: int) -> Iterator[pa.RecordBatch]:
    long = [(word.decode("latin-1"), n) for word, n in found.items() if len(word) >= min_letters]
    for at in range(0, len(long), 50_000):
        words, counts = zip(*long[at : at + 50_000])
        yield pa.RecordBatch.from_pydict({"word": words, "n": pa.array(counts, pa.int64())})


def pivots(cost_left: list[float], cost_right: list[float], places: list[int]) -> tuple[int, int]:
    """The two places, at least two letters apart, whose costs have the smallest sum.

    The first pivot is searched with the letters before it and the second with those after it.  Going
    from left to right, the best first pivot so far is kept for each place that may follow it.
    """
    best, choice, first, waiting = float("inf"), (-1, -1), -1, 0
    for at in places:
        while places[waiting] <= at - 2:
            if first < 0 or cost_left[places[waiting]] < cost_left[first]:
                first = places[waiting]
            waiting += 1
        if first >= 0 and cost_left[first] + cost_right[at] < best:
            best, choice = cost_left[first] + cost_right[at], (first, at)
    return choice


def index_keys(word: str, rarity: dict[str, float], prefix_grams: int) -> tuple[list[str], list[str]]:
    """The keys of a word's pivots, and those under which others find it.

    ``rarity`` is the logarithm of the share of words with a bigram, so that the sum over the bigrams
    on one side of a place tells how many words agree there.
    """
    grams = [word[i : i + 2] for i in range(len(word) - 1)]
    order = sorted((rarity[g], g) for g in grams)
    last = order[min(prefix_grams, len(order)) - 1]
    places = [i for i, g in enumerate(grams) if (rarity[g], g) <= last]  # every copy of the last bigram too
    left, right = [0.0] * len(grams), [0.0] * len(grams)
    for i, g in enumerate(grams):
        left[i] = rarity[g] + (left[i - 2] if i > 1 else 0)
    for i in range(len(grams) - 1, -1, -1):
        right[i] = rarity[grams[i]] + (right[i + 2] if i + 2 < len(grams) else 0)
    shares = [[exp(x) for x in side] for side in (left, right)]
    first, second = pivots(*shares, places)
    size = len(word)
    searched = [f"{n}{key}" for n in (size - 1, size, size + 1) for key in (f"<{word[:first + 2]}", f">{word[second:]}")]
    return searched, [f"{size}{key}" for i in places for key in (f"<{word[:i + 2]}", f">{word[i:]}")]


def near_words(words: DataFrame, prefix_grams: int = 4) -> DataFrame:
    """``word, other`` for all words that are one inserted, deleted or replaced letter apart, both ways round.

    ``words`` has each word once, of five or more Latin letters.  Two pivots need ``prefix_grams`` of 3 or more.
    """
    grams = words.select(F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2))))).alias("gram"))
    # Words consist of 90 different letters, so there are at most 8,100 bigrams.
    counts = {r.gram: r.n for r in grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).collect()}
    most = 1 + max(counts.values(), default=0)
    rarity = {gram: log(n / most) for gram, n in counts.items()}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, key, searches, letters = [], [], [], []
            for w in batch.column(0).to_pylist():
                mask = 0
                for c in w:
                    mask ^= 1 << (ord(c) & 63)
                mask -= (mask >> 63) << 64  # as a signed number
                for search, keys in zip((True, False), index_keys(w, rarity, prefix_grams)):
                    word += [w] * len(keys)
                    key += keys
                    searches += [search] * len(keys)
                    letters += [mask] * len(keys)
            yield pa.RecordBatch.from_pydict({"key": key, "word": word, "searches": searches, "letters": pa.array(letters, pa.int64())})

    keys = written(words.select("word").mapInArrow(index, "key string, word string, searches boolean, letters long"), "spelling")
    a = keys.where("searches").select("key", F.col("word").alias("a"), F.col("letters").alias("of_a"))
    b = keys.where("not searches").select("key", F.col("word").alias("b"), F.col("letters").alias("of_b"))
    # One edit changes the parity of at most two letters: a cheap test before the edit distance.
    close = (F.bit_count(F.col("of_a").bitwiseXOR(F.col("of_b"))) <= 2) & (F.levenshtein("a", "b", 1) == 1)
    found = a.join(b, (a.key == b.key) & close).select("a", "b")
    both = found.select(F.inline(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("other")),
                                         F.struct(F.col("b").alias("word"), F.col("a").alias("other")))))
    return both.distinct()


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word that occurs ``min_count`` times or more.

    ``n_near`` counts the words one letter apart.  The most frequent of them (the first in code-point
    order if several are) is the word's ``form``, provided that it's at least ``ratio`` times as frequent,
    and ``root`` is where the forms lead from one to the next.  No words give no rows.
    """
    words = written(word_counts(docs, text_col, min_letters).where(F.col("n") >= min_count), "spelling")
    near = near_words(words).join(words.select(F.col("word").alias("other"), F.col("n").alias("m")), "other")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("m"), "other")).alias("top"))
    leads = -F.col("top.col1") >= ratio * F.col("n")
    formed = written(words.join(best, "word", "left").select(
        "word", F.when(leads, F.col("top.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, -F.col("top.col1")).alias("form_n"),
    ), "spelling")
    # The count grows by the ratio with each step, which bounds the steps; each round doubles those taken.
    steps = log(max(formed.agg(F.max("n")).first()[0] or 1, 1), ratio)
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while steps > 1:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling")
        steps /= 2
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
