"""Classifiers on held-out made-up texts, exact search against brute force, and edit fingerprints."""

import random

import numpy as np

import corpus_pipeline
from cartwheel.llm import edit_fingerprints, quality, toxicity

WORDS = [a + b for a in ("ta", "ri", "mo", "ken", "su", "lor") for b in ("na", "vel", "pi", "dor", "st", "um")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(1)
    texts = [(prose(rng, rng.randint(5, 200)), 1) for _ in range(200)]
    texts += [(" ".join([rng.choice(WORDS).upper() + "!!"] * rng.randint(5, 60)), 0) for _ in range(100)]
    rng.shuffle(texts)
    frame = spark.createDataFrame([(t, y) for t, y in texts[:200]] + [(None, None)], "text string, label int")
    model = quality.fit_quality(frame.select(quality.statistics("text").alias("stats"), "label"))
    scores = model.scores(np.array([quality.text_statistics(t) for t, _ in texts[200:]]))
    assert np.mean((scores >= 0.5) == [y == 1 for _, y in texts[200:]]) > 0.97
    assert all(0 <= s <= 1 for s in model.scores(np.array([quality.text_statistics(t) for t in (None, "", "a", "x" * 100_000)])))
    untrained = quality.fit_quality(frame.limit(0).select(quality.statistics("text").alias("stats"), "label"))
    assert untrained.scores(np.zeros((1, len(quality.STATISTICS)))) == 0.5


def test_quality_stage_learns_from_the_whole_folder(spark, scratch):
    rng = random.Random(6)
    rows = [(i, prose(rng, 60) if i % 2 else " ".join([rng.choice(WORDS).upper() + "!!"] * 30)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    labels.write.parquet(f"{scratch}/labels.parquet")
    good = docs.where("doc_id % 2 = 1")
    assert corpus_pipeline.keep_good(spark, good, scratch).count() > 95
    assert corpus_pipeline.keep_good(spark, docs, scratch).where("doc_id % 2 = 0").count() < 5
    docs.write.parquet(f"{scratch}/unlabelled/documents.parquet")
    labels.limit(0).write.parquet(f"{scratch}/unlabelled/labels.parquet")
    assert corpus_pipeline.keep_good(spark, docs, f"{scratch}/unlabelled").count() == 200


def toxic_corpus(rng, n):
    rows = []
    for i in range(n):
        words, bad = prose(rng, rng.randint(20, 80)).split(), i % 5 == 0
        for _ in range(3 * bad):  # made-up insults
            words.insert(rng.randrange(len(words)), rng.choice(["grobnik", "zwartling", "plomper"]))
        rows.append((i, " ".join(words), int(bad)))
    return rows


def test_toxicity_finds_held_out_insults_and_searches_exactly(spark):
    rows = toxic_corpus(random.Random(2), 600)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:400]], "doc_id long, label int")
    model = toxicity.fit_toxicity(docs, labels)
    judged = [(model.judge(text)[0] >= 0.3) == bool(bad) for _, text, bad in rows[400:]]
    assert np.mean(judged) > 0.98
    # Every example's dense vector, compared with each query
    dense = np.zeros((len(model.labels), len(model.idf)))
    for place in range(len(dense)):
        dense[place] = model.weights[model.slot[:, place // toxicity.BLOCK], place % toxicity.BLOCK]
    for _, text, _ in rows[400:450]:
        counts = model.counts(text)
        ids, weights = toxicity._vector(counts, model.idf)
        cosine = np.sort(dense[:, ids] @ weights)[::-1][: model.neighbours]
        assert np.allclose(model.nearest(counts)[1], cosine, atol=1e-6)
    assert 0 <= model.judge(None)[0] < 0.3 and len(docs.select(model.score("text")).collect()) == 601
    assert toxicity.fit_toxicity(docs, labels.limit(0)).judge("anything")[0] == 0


def test_a_copied_text_does_not_hide_toxic_words(spark):
    rows = toxic_corpus(random.Random(5), 600)
    letters = "abcdefghijklmnop"
    long = " ".join(letters[i >> 8] + letters[i >> 4 & 15] + letters[i & 15] for i in range(2500))
    copies = [(1000 + i, long, 1) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows + copies], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:400] + copies], "doc_id long, label int")
    model = toxicity.fit_toxicity(docs, labels)
    assert {"grobnik", "zwartling", "plomper"} <= set(model.terms)
    assert np.mean([(model.judge(text)[0] >= 0.3) == bool(bad) for _, text, bad in rows[400:]]) > 0.98
    # Unlabelled documents count for the weights too
    held = sum("grobnik" in text.lower() for _, text, _ in rows)
    assert np.isclose(model.idf[model.terms["grobnik"]], np.log(801 / (1 + held)) + 1)


def test_edit_fingerprints_follow_edits(spark):
    rng = random.Random(3)
    a, b = prose(rng, 400), prose(rng, 400)
    near = a[:200] + "zz" + a[203:]
    rows = [("same", a, a), ("near", a, near), ("half", a, a[: len(a) // 2] + b[len(a) // 2 :]), ("other", a, b), ("none", None, ""), ("empty", "", a)]
    frame = spark.createDataFrame(rows, "name string, x string, y string")
    prints = frame.select("name", *[edit_fingerprints.edit_fingerprint(c).alias(c) for c in "xy"])
    got = {r.name: r.l for r in prints.select("name", edit_fingerprints.likeness("x", "y").alias("l")).collect()}
    assert got["same"] == got["none"] == 1 and got["near"] > 0.85 and 0.35 < got["half"] < 0.75 and got["other"] < 0.3 and got["empty"] < 0.2


def test_similar_texts_finds_the_edited_copies(spark):
    rng = random.Random(4)
    texts = [prose(rng, 150) for _ in range(60)]
    copies = [t[:300] + "q" + t[300:] for t in texts]
    frame = spark.createDataFrame(list(enumerate(texts + copies + copies[:5])), "query long, text string")
    prints = frame.select("query", edit_fingerprints.edit_fingerprint("text").alias("fingerprint"))
    found = edit_fingerprints.similar_texts(prints.where("query < 60"), prints.where("query >= 60"))
    near = found.join(prints.withColumnRenamed("query", "doc").where("doc >= 60 and doc < 120"), "fingerprint").collect()
    assert sum(r.doc == r.query + 60 for r in near) >= 54 and all(r.likeness >= 0.8 for r in near)
