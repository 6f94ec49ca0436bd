"""Spelling groups and source differences against brute force."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cartwheel.llm.source_audit import shares, source_divergence
from cartwheel.llm.spelling import near_words, spelling_variants


def one_apart(a, b):
    """Whether two words differ by one inserted, deleted or replaced letter."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("letters, prefix_grams", [("ab", 3), ("abcé", 4), ("abcdefgÿ", 3)])
def test_near_words_equal_all_comparisons(spark, letters, prefix_grams):
    rng = np.random.default_rng(len(letters))
    words = {"".join(rng.choice(list(letters), rng.integers(5, 11))) for _ in range(350)}
    words |= {w[:i] + w[i + 1 :] for w in list(words)[:80] for i in range(0, len(w), 3) if len(w) > 5}
    got = {tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string"), prefix_grams).collect()}
    assert got == {(a, b) for a in words for b in words if one_apart(a, b)}


def test_variants_of_odd_texts(spark):
    texts = ["Spelling, spelling SPELLING spelling spelling; spelling", "speling speling speling", "spellin " * 12, None, "", "x" * 9000,
             "spellin spellins spellins spellins", "Éclair éclair Éclair Éclair word word word", "alone alone alone"]
    docs = spark.createDataFrame([(t, "a", 1) for t in texts], "text string, word string, n int")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert got == {
        "spelling": ("spellin", "spellin", 6, 3, 13), "speling": ("spelling", "spellin", 3, 1, 6),
        "spellin": (None, "spellin", 13, 2, None), "spellins": ("spellin", "spellin", 3, 2, 13),
        "Éclair": (None, "Éclair", 3, 0, None), "alone": (None, "alone", 3, 0, None),
    }
    assert spelling_variants(docs.limit(0)).count() == 0


def plain_divergence(rows, min_docs, top):
    """The definition, term by term."""
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, used = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = term.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        used[lang or ""].update(set(terms))
    out = set()
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in used[lang].items() if n >= min_docs]
        of = {s: c for (g, s), c in counts.items() if g == lang}

        def share(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p, whole = {s: share(c) for s, c in of.items()}, share(sum(of.values(), Counter()))
        for s in of:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in of if o != s]
            terms = [(-((p[s][t] - whole[t]) ** 2 // whole[t]), t) for t in kept if of[s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("top", [3, 200])
def test_divergence_equals_the_definition(spark, top):
    rng = np.random.default_rng(5)
    words = ["the", "The", "été", "Été", "zwölf", "a1b", "x_y", "中文", "of", "data", "Ω"]
    rows = [(" ".join(rng.choice(words, rng.integers(0, 9))), str(rng.choice(["en", "de"])), str(rng.choice(["s", "t", "u"]))) for _ in range(90)]
    rows += [(None, None, None), ("", "en", "silent"), ("only here", "xx", "p"), ("", "xx", "q"), ("the " * 5000, "en", None), *rows[:9]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int")
    got = [tuple(r) for r in source_divergence(docs, top_terms=top).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergence(rows, 3, top)
    assert source_divergence(docs.limit(0)).count() == 0


def test_shares_of_large_counts_are_exact():
    counts, total = np.array([0, 1, 10**12, 4 * 10**15]), 8 * 10**15 + 7
    assert shares(counts, total).tolist() == [1 + 10**9 * (c + 1) // total for c in counts.tolist()]
