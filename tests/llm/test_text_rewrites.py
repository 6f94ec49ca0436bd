"""Exact round trips: packed pieces, pseudonyms and subword segmentations; article text of made-up pages."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from cartwheel.llm import main_text, packing, pseudonyms, queries, subwords

ODD = [None, "", " ", "  two  spaces \n\n and\tmore ", "▁ literal ▁", "日本語 é ﬁ   x", "a" * 5000, "🙂" * 60, "word " * 9000, "<|endoftext|> kept", "it's 12 o'clock,\nsaid X."]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_docs(spark):
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD + ODD[:3])] + [(None, "no id", 1)], "doc_id long, text string, length int")


def test_packed_pieces_hold_every_id_once(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = packing.pack_documents(odd_docs(spark), tokenizer_file("byte_bpe_50k.json"), group_pieces=4).collect()
    pieces, used = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(bytes(r.ids), dtype="<u4")
        assert len(ids) == r.length <= 2048 and zlib.crc32(bytes(r.ids)) == r.ids_crc32
        pieces[r.doc_id].append((r.start, ids.tolist()))
        used[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(ODD + ODD[:3]):
        got = [x for _, ids in sorted(pieces[i]) for x in ids]
        assert got == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    for places in used.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 2048
    assert packing.pack_documents(odd_docs(spark).limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_packing_groups_hold_lengths_not_ids(spark):
    packed = packing.pack_documents(odd_docs(spark), tokenizer_file("byte_bpe_50k.json"))
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    grouped = [step for step in plan.splitlines() if "FlatMapGroupsInPandas" in step]
    assert grouped and not any("ids" in step for step in grouped)


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    lengths = np.random.default_rng(1).integers(1, 100, 300)
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    free = []
    for i in np.argsort(-lengths, kind="stable"):
        fit = next((b for b, f in enumerate(free) if f >= lengths[i]), len(free))
        free += [100] * (fit == len(free))
        assert (bins[i], offsets[i]) == (fit, 100 - free[fit])
        free[fit] -= lengths[i]


def test_segmentations_decode_to_the_text_and_repeat(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    docs = odd_docs(spark)
    cut = docs.select("doc_id", "text", subwords.sampled_pieces("text", "doc_id", model).alias("p"))
    rows = cut.select("*", subwords.decoded("p", model).alias("back")).collect()
    assert all(r.back == r.text for r in rows) and len(rows) == docs.count()
    again = {r.doc_id: r.p for r in cut.repartition(3).collect()}
    assert all(again[r.doc_id] == r.p for r in rows)


def test_segmentations_follow_the_pieces_weights():
    lattice = subwords.Lattice(tokenizer_file("piece_bpe_32k.model"), 1.0)
    drawn = lattice.sample(["hello"] * 20_000, np.arange(20_000))
    weight = {i: w for i, w in lattice.pieces.values()}
    spelt = {p: i for p, (i, _) in lattice.pieces.items()}

    def paths(word):
        if not word:
            return [((), 1.0)]
        return [((spelt[word[:n]], *rest), w * weight[spelt[word[:n]]]) for n in range(1, len(word) + 1) if word[:n] in spelt for rest, w in paths(word[n:])]

    every = dict(paths(" hello"))
    total = sum(every.values())
    for path, w in every.items():
        share = np.mean([tuple(d.tolist()) == path for d in drawn])
        assert share == pytest.approx(w / total, abs=0.015)


KEY = b"k" * 32
#: Made-up personal data.
PERSONAL = (
    "Call +1 (152) 555-8590 or (415) 555-2671, mail ann.19@mail5.example.com; card 4000038985693383, host 10.20.30.4, "
    'born 1984-02-29 or 31/12/1999, number 078-05-1120, token = "1eb9c654e721b4f812088970e66a6345cee33dd6"'
)


def test_pseudonyms_keep_formats_and_can_be_undone():
    new, count = pseudonyms.replace_personal(PERSONAL, KEY)
    assert count == 9
    for value in ("555-8590", "555-2671", "ann.19", "4000038985693383", "10.20.30.4", "1984-02-29", "31/12/1999", "078-05-1120", "1eb9c654"):
        assert value not in new
    assert pseudonyms.replace_personal(new, KEY, undo=True) == (PERSONAL, 9)
    card = new.split("card ")[1][:16]
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]


def test_equal_values_stay_linked_and_other_numbers_stay():
    one = pseudonyms.replace_personal("4000038985693383", KEY)[0]
    assert pseudonyms.replace_personal("4000-0389-8569-3383", KEY)[0].replace("-", "") == one
    clean = "Version 2.0. of 1234567890123456, pages 100-200, 999.1.1.1 and 2025-02-30 at 12:30"
    assert pseudonyms.replace_personal(clean, KEY) == (clean, 0)
    assert pseudonyms.replace_personal(None, KEY) == (None, 0)


def test_numbers_beside_others_are_replaced():
    card, other, phone, host = "4000038985693383", "5500000000000004", "+1 (826) 555-4081", "190.137.223.204"  # made up
    spaced = "4000 0389 8569 3383"
    for values, beside in [
        ([card, other], ""), ([card], "123"), ([card], "12"), ([spaced], "123"), ([spaced, "5500 0000 0000 0004"], ""), ([phone, host], ""),
        ([phone, card], ""), (["415 555 2671", "415 555 2672"], ""), (["415-555-2671"], "12"), ([spaced, "2027-12-01"], ""),
    ]:
        for parts in ([*values, beside], [beside, *values]):
            text = " ".join(parts).strip()
            new, count = pseudonyms.replace_personal(text, KEY)
            assert count == len(values) and not any(v in new for v in values) and beside in new.split(" ") + [""]
            assert pseudonyms.replace_personal(new, KEY, undo=True) == (text, count)
    assert pseudonyms.replace_personal(f"{card} 123", KEY)[0] == pseudonyms.replace_personal(card, KEY)[0] + " 123"


def test_french_and_german_phone_numbers_are_replaced():
    for phone in (  # made up
        "01 23 45 67 89", "01.23.45.67.89", "+33 1 23 45 67 89", "+33123456789", "030 12345678", "0171/1234567", "+49 30 12345678", "+49 171 1234567",
    ):
        for text in (phone, f"Tel. {phone}, mobil", f"({phone})"):
            new, count = pseudonyms.replace_personal(text, KEY)
            assert count == 1 and phone not in new and len(new) == len(text) and new.startswith(text[:text.index(phone) + 1])
            assert pseudonyms.replace_personal(new, KEY, undo=True) == (text, 1)
    clean = "Lots 11 22 33 44 55, 30 12345678 copies, 01 02 03 and 2027 123456"
    assert pseudonyms.replace_personal(clean, KEY) == (clean, 0)


def test_number_tables_can_be_undone():
    rng = np.random.default_rng(5)
    for low, high in ((0, 10), (100, 1000), (1000, 10_000), (0, 10_000)):
        text = " ".join(map(str, rng.integers(low, high, 2000)))
        new, count = pseudonyms.replace_personal(text, KEY)
        assert pseudonyms.replace_personal(new, KEY, undo=True) == (text, count)


def test_permutation_is_one_to_one():
    for size in (1, 2, 97, 1000):
        assert sorted(pseudonyms.permute(i, size, KEY, "t") for i in range(size)) == list(range(size))


def test_main_text_of_odd_pages():
    long = "A sentence with a comma, and more of it. " * 5
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body class="with-sidebar"><header><p>{long}</p></header><nav><a>Menu</a></nav>
    <div class="cookie-notice">{long}</div><article><header><h1>Title &amp; more</h1></header><p><b>{long}<br>next<p>Short</p><form>{long}</form>
    <ul><li>one<li>two</ul><script>var a = "<p>no</p>";</script><div class="ad">{long}</div></article><aside>{long}</aside><section id="comments">{long}</section><footer>{long}</footer>"""
    assert main_text.main_text(page) == "\n".join(["Title & more", long.strip() + " next", "Short", "one", "two"])
    assert [main_text.main_text(p) for p in (None, "", "<p>", "plain &lt; text", "<p>a<p>b\n c")] == ["", "", "", "plain < text", "a\nb c"]


def test_main_text_inside_elements_with_misleading_names():
    long, side = "A sentence with a comma, and more of it. " * 5, '<div class="sidebar"><p>Links, and more.</p></div>'
    for name in ("layout with-sidebar", "no-sidebar", "comments-open"):
        for tag in ("article", "div"):
            page = f'<body><div class="{name}"><{tag}><h1>Title</h1><p>{long}</p><p>{long}</p></{tag}>{side}</div><div id="comments"><p>{long * 9}</p></div>'
            assert main_text.main_text(page) == "\n".join(["Title", long.strip(), long.strip()]), (name, tag)


def test_main_text_of_pages_without_all_tags():
    long = "A sentence with a comma, and more of it. " * 5
    for start in ("<html><head><title>T</title>", "<head><meta charset=utf-8><title>T</title><script>x</script>", "<title>T</title>", ""):
        assert main_text.main_text(f"{start}<article><h1>Head</h1><p>{long}</article>") == f"Head\n{long.strip()}", start


def test_main_text_of_deep_pages():
    assert main_text.main_text("<div>" * 50_000 + "Text, here." + "</section>" * 50_000) == "Text, here."
    assert main_text.main_text("<div>x, " * 50_000).count("\n") == 49_999


def test_pseudonymised_documents_keep_their_other_columns(spark, scratch):
    docs = spark.createDataFrame([(1, "+33 1 23 45 67 89", "a", 7), (2, None, None, None)], "doc_id long, text string, new string, replaced int")  # made up
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = queries.pseudonymised_documents(spark, scratch)
    assert got.columns == ["doc_id", "text", "new", "replaced"]
    assert {(r.doc_id, r.new, r.replaced) for r in got.collect()} == {(1, "a", 1), (2, None, 0)}
