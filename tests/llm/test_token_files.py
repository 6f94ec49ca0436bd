"""Words encoded one by one, and files of token ids, against the tokenizer itself."""

import os
import random

import numpy as np
import pytest

from cartwheel.llm import encoding
from cartwheel.llm.token_files import read_token_files, write_token_files

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def ids_of(file, texts):
    from tokenizers import Tokenizer

    coded = Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)
    return [np.array(e.ids, dtype="<u4").tobytes() for e in coded]


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("remembered", [0, 500_000])
def test_words_give_the_ids_of_whole_texts(monkeypatch, name, remembered):
    monkeypatch.setattr(encoding, "REMEMBERED", remembered)
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    pieces = [*"aabcDEZ   \n\t',.<|>_019Éßöİıẞµª²¼\x85\xa0\x1c\x0bŕ一ς", "'s", "'ll", "'RE", "<|endoftext|>", " \n", "\n ", "é"]
    draw = random.Random(1)
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 12))) for _ in range(20_000)]
    encoder = encoding.Encoder(file)
    assert encoder.encode(texts[:9_000]) + encoder.encode(texts[9_000:]) == ids_of(file, texts)


@pytest.mark.parametrize("name", FILES)
def test_new_words_are_not_cut_again(monkeypatch, name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, texts = encoding.Encoder(file), ["Élan, it's 1234 unheardofwords \n\t at once!!", "x\x00\x7f\xa0\u017e"]
    whole = []
    monkeypatch.setattr(encoder, "_whole", lambda texts: whole.extend(texts) or [])
    assert encoder.encode(texts) == ids_of(file, texts) and not whole


def test_rare_words_are_forgotten_and_frequent_ones_kept(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED", 1_000)
    encoder = encoding.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]))
    letters = str.maketrans("0123456789", "abcdefghij")
    for i in range(100):  # 10,000 rare words, and a frequent one that comes late
        encoder.encode([" ".join(f"rare{j}".translate(letters) for j in range(100 * i, 100 * i + 100)) + " often" * (i > 50)])
    held = {**encoder.known, **encoder.known.before}
    assert " often" in held and " rareb" not in held and len(held) < 2_500


@pytest.mark.parametrize("name, end_id, kind", [(FILES[0], 1, "<u2"), (FILES[1], 70_000, "<u4")])
def test_files_keep_every_document(spark, scratch, name, end_id, kind):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = {i * 7 - 70: "one more text " * (i % 5) + str(i) for i in range(1500)} | {2**60 + 1: "far", 2**60: "word " * 40_000}
    rows = [*texts.items(), (None, "without an id"), (3, None), (3, "again"), (3, "again"), (5, "")]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small shards stay apart
    shards = write_token_files(docs, file, f"file://{scratch}/ids", end_id=end_id)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {s.kind for s in shards.collect()} == {kind} and shards.count() > 1
    got = sorted(read_token_files(shards, f"file://{scratch}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    end = np.array([end_id], dtype="<u4").tobytes()
    want = dict(zip([(i, t) for i, t in rows], ids_of(file, [t or "" for _, t in rows])))
    assert sorted((r.doc_id or 0, r.ids) for r in got) == sorted((i or 0, ids + end) for (i, t), ids in zip(rows, map(want.get, rows)))
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]


def test_no_documents_give_no_files(spark, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    shards = write_token_files(spark.createDataFrame([], "doc_id string, text string"), file, scratch)
    assert shards.count() == 0 and read_token_files(shards, scratch).count() == 0
