"""Quality rules and URL lists against plain versions of their definitions."""

import random
import re
from collections import Counter

import pytest

from cartwheel.llm import host_rules, url_filter


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def odd_texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "a b c d e", "a b c d e a b c d e", "x\n x\nx\n\n \nx", "a " * 3000, "é ü 日本 #*$ <|>\x0b a\x1cb", "a\r\nb\r\na\r\nb"]
    return texts + [" ".join(rng.choice("abc") + "\n" * (rng.random() < 0.1) for _ in range(rng.randint(3, 60))) for _ in range(80)]


def test_counts_equal_the_definition(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, f"h{i % 3}", "clash") for i, t in enumerate(texts)], "doc_id long, text string, source string, host string")
    for r in host_rules.judge_documents(docs).collect():
        want = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.kept and r.base_failed)


def test_a_bad_host_is_rejected_and_a_small_one_is_not(spark):
    good, bad = "one two three four five six seven eight nine ten eleven", "short"
    rows = [("bad", bad)] * 80 + [("bad", good)] * 20 + [("good", good)] * 100 + [("tiny", bad), ("tiny", good), (None, good)]
    rows += [(f"h{i}", good) for i in range(30) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in host_rules.judge_documents(docs).collect()}
    assert len(kept) == len(rows)
    assert [h for i, (h, t) in enumerate(rows) if t == good and not kept[i]] == ["bad"] * 20
    assert host_rules.judge_documents(docs.limit(0)).count() == 0


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def plain_verdict(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1], match[2]) if match else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_verdicts_equal_the_definition(spark):
    urls = [None, "", "no scheme/en/1", "http://", "http://EXAMPLE.org/en/12?x=/es/", "https://a.b.example.org/es/1", "http://example.org/es", "http://badexample.org/es/",
            "http://org/", "http://x.org", "ftp://x.com/de/#top", "http://x.com/fr/1", "http://x.net/de/", "http://a?://b.com/de/", "http://.com/de/", "http://ÉX.com/de/x\ny"]
    urls += urls[:5] * 2
    rows = [(i, u, "clash") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    listed = spark.createDataFrame([*RULES, (None, "/", "block")], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed).collect()}
    assert got == {i: plain_verdict(u) for i, u, _ in rows}
    assert url_filter.judge_urls(pages.limit(0), listed).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, listed.limit(0)).collect()} == {"allow"}


def test_bloom_filter_has_no_false_misses(spark):
    keys = spark.range(5000).selectExpr("concat('k', id) key")
    bloom = url_filter.bloom_filter(keys)
    import numpy as np
    import xxhash

    def hits(names):
        word, bits = url_filter._word_and_bits(np.array([xxhash.xxh64_intdigest(n, 42) for n in names], dtype=np.uint64), len(bloom))
        return (bloom[word] & bits == bits).mean()

    assert hits([f"k{i}" for i in range(5000)]) == 1
    assert hits([f"n{i}" for i in range(5000)]) < 0.05


@pytest.mark.parametrize("rates", [[(100, 0), (100, 0)], [(1, 1)], [(50, 10), (50, 10), (3, 0)]])
def test_host_rates_stay_between_zero_and_one(spark, rates):
    rows = [(f"h{i}", k < bad) for i, (n, bad) in enumerate(rates) for k in range(n)]
    found = host_rules.host_rates(spark.createDataFrame(rows, "host string, base_failed boolean")).collect()
    assert len(found) == len(rates) and all(0 <= r.host_rate <= 1 for r in found)
