"""Fingerprints, links and groups against brute force."""

import numpy as np
import pandas as pd
import pytest
import xxhash

import corpus_pipeline
from cartwheel.llm import simhash
from cartwheel.operators.components import connected_components


def roots(n, links):
    """Smallest member of each node's component."""
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return [find(i) for i in range(n)]


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


@pytest.mark.parametrize("text", ["", " \n", "One", "a b c", "a b c d", "A b\tC d e É f\x0bg", "x " * 70_000, "a b c d e"])
def test_fingerprint_equals_the_definition(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("cell_rows", [20_000, 3])
def test_links_connect_exactly_what_is_near(spark, cell_rows):
    rng = np.random.default_rng(3)
    prints = [rng.integers(0, 2**63, 150, dtype=np.uint64)]
    for _ in range(4):  # chains of fingerprints two or three bits apart, and dense regions
        step = prints[-1].copy()
        for _ in range(rng.integers(2, 4)):
            step ^= np.uint64(1) << rng.integers(0, 64, len(step)).astype(np.uint64)
        prints.append(step)
    prints.append(prints[0][0] ^ np.arange(200, dtype=np.uint64))
    prints = np.unique(np.concatenate(prints))
    apart = np.bitwise_count(prints[:, None] ^ prints[None, :])
    want = roots(len(prints), np.argwhere(np.triu(apart <= 4, 1)))
    place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    frame = spark.createDataFrame(pd.DataFrame({"fp": prints.view(np.int64)}))
    links = simhash.hamming_links(frame, 4, cell_rows).collect()
    assert all(np.bitwise_count(prints[place[r.a]] ^ prints[place[r.b]]) <= 64 for r in links)
    assert roots(len(prints), [(place[r.a], place[r.b]) for r in links]) == want


def test_groups_of_odd_rows(spark):
    rows = [(5, "same words in every copy"), (3, "same words in every copy"), (3, "same words in every copy"), (9, None),
            (8, ""), (None, "alone among the others here"), (1, "quite another text than all the rest")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, component string, fp int")
    got = sorted((r.doc_id or 0, r.component_id, r.fingerprint) for r in simhash.near_duplicate_groups(docs).collect())
    assert [g[:2] for g in got] == [(0, None), (1, 1), (3, 3), (3, 3), (5, 3), (8, 8), (9, 8)]
    assert got[-1][2] == "0" * 16 and all(len(g[2]) == 16 for g in got)
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "test").collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 200: 200, 201: 200}


def test_one_document_of_each_group_stays(spark, scratch):
    copied, other = "the same words stand in every copy here", "a text of its own with the id of another one"
    rows = [(5, copied), (3, copied), (3, other), (None, copied), (None, copied), (None, "alone without any id, unlike all the others"),
            (8, None), (9, ""), (12, "twice the very same row of words"), (12, "twice the very same row of words")]
    docs = spark.createDataFrame([(*r, "en", i % 2 * 0) for i, r in enumerate(rows)], "doc_id long, text string, _lang string, n_chars int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(3, copied), (3, other), (0, rows[5][1]), (8, ""), (12, rows[8][1])])
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), scratch).count() == 0
