"""Operators that look at one text at a time, against plain Python."""

import hashlib
import random
import re

import numpy as np
import pytest
import regex
import zstandard
from pyspark.sql import functions as F

from pinlake.llm import language, personal, pieces, quality
from pinlake.llm.jobs import vocabulary
from tests.llm.rows import documents, odd_texts, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df, *columns):
    return {r["doc_id"]: r if not columns else tuple(r[c] for c in columns) for r in df.collect()}


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)} if len(runs) < 3000 else set()
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_equal_plain_counts(spark):
    rng = random.Random(1)
    part = sentence(rng, 12)
    texts = [*odd_texts(rng), f"{part} x {part}", f"{part}\n{part}\n{part} # $$", "a b " * 30, *(sentence(rng, 60) for _ in range(5))]
    got = by_id(quality.quality_report(documents(spark, texts)))
    for i, text in enumerate(texts):
        want = plain_measures(text)
        row = got[i]
        assert tuple(row)[1:6] == want, (i, text and text[:40])
        failed = want[0] < 20 or 100 * want[4] > 30 * want[0]
        assert row["base_failed"] == failed and not (failed and row["kept"])
    assert all(got[i]["kept"] for i in range(len(texts) - 5, len(texts)))


def test_verdict_does_not_depend_on_the_order_of_rules(spark):
    rng = random.Random(2)
    docs = documents(spark, [*odd_texts(rng), *(sentence(rng, n) for n in range(5, 60, 5)), "### $$$ " * 30])
    forward = by_id(quality.judge(docs, rules=quality.RULES).filter("rejected_by is null"))
    backward = by_id(quality.judge(docs, rules=quality.RULES[::-1]).filter("rejected_by is null"))
    assert set(forward) == set(backward) and forward
    assert sorted(r.name for r in quality.plan_rules(docs)) == sorted(r.name for r in quality.RULES)
    assert quality.judge(docs.limit(0)).count() == 0


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def plain_spans(text):
    """The four basic kinds, each by one scan of a regular expression."""
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_personal_data_equals_plain_scans(spark):
    rng = random.Random(3)
    # Made-up addresses and numbers, and random strings of the characters that matter.
    made = ["é a.b+c@mail.example.com, 10.0.0.256 1.2.3.4.5.6.7.8 x", "@a@b@c.d@e.f 4111 1111 1111 1111", "+1 (555) 010-9999 +1+2",
            "4111-1111-1111-1111 +49 30 1234567. 00010.1.1.1", 'token = "abc123def456"', "ftp://joe:pw@host/x"]
    made += ["".join(rng.choice("0123456789 .-+@ab(") for _ in range(300)) for _ in range(60)]
    texts = [*odd_texts(rng), *made]
    got = by_id(personal.personal_data_report(documents(spark, texts)))
    for i, text in enumerate(texts):
        want = plain_spans(text or "")
        line = ",".join(f"{personal.KINDS[k]}:{a}:{b}" for a, k, b in want)
        assert got[i]["base_sha256"] == hashlib.sha256(line.encode()).hexdigest(), text
        assert [got[i][f"n_{k}"] for k in personal.KINDS[:4]] == [sum(s[1] == k for s in want) for k in range(4)]
    assert "account:9:21" in got[len(odd_texts(random.Random(3))) + 4]["spans"]


@pytest.mark.parametrize("text, value", [  # all made up
    ("API key: abc123def", "abc123def"), ("İ User ID: u-10293", "u-10293"), ("Customer ID: 99812x", "99812x"),
    ("Tax ID = 12-345678", "12-345678"), ("pAssWord: hunter22", "hunter22"),
    ("IBAN: DE89 3704 0044 0532 0130 00 for the rent", "DE89 3704 0044 0532 0130 00"),
    ("IBAN ES91 2100 0418 4502 0005 1332 and more", "ES91 2100 0418 4502 0005 1332"),
    ("iban: DE00 1111 2222 3333 4444 55 with that", "DE00 1111 2222 3333 4444 55"), ("IBAN: DE89370400440532013000", "DE89370400440532013000"),
])
def test_identifiers_after_cues_in_any_case(text, value):
    found = [text[a:b] for a, kind, b in personal.find_spans(text, personal._anchors()) if personal.KINDS[kind] == "account"]
    assert found == [value]


def test_masking_replaces_spans_and_nothing_else(spark):
    texts = [None, "", "plain text", "mail joe@example.com now", "é 4111 1111 1111 1111!"]  # made up
    docs = documents(spark, texts).withColumn("spans", F.lit(1))
    masked = personal.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert by_id(masked, "text") == {
        0: (None,), 1: ("",), 2: ("plain text",), 3: ("mail <email> now",), 4: ("é <card>!",)}


def test_masking_runs_in_one_python_worker_per_task(spark, capsys):
    personal.mask_personal_data(documents(spark, ["mail a@b.example now"])).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_languages_of_held_out_texts(spark, sf001):
    report = language.language_report(spark.read.parquet(f"{sf001}/documents.parquet"))
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = report.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95


def test_language_of_odd_texts(spark):
    docs = documents(spark, odd_texts(random.Random(4)))
    model = {"aa": b"anna banana hannah manna " * 50, "oo": b"foot good moon wood bloom " * 50}
    got = by_id(language.identify(docs, model).select("doc_id", "language.*"))
    assert [got[i]["lang"] for i in (0, 1, 2, 7)] == ["und"] * 4
    assert all(0 <= r["score"] <= 1 for r in got.values())
    asked = documents(spark, ["Banana, manna!", "good wood"])
    assert by_id(language.identify(asked, model).select("doc_id", "language.*"), "lang") == {0: ("aa",), 1: ("oo",)}
    assert language.learn(docs.filter("lang is null")) == {}
    assert by_id(language.identify(asked, {}).select("doc_id", "language.*"), "lang") == {0: ("und",), 1: ("und",)}


def test_languages_equal_plain_compression(spark):
    """Words of four made-up languages, with marks, digits and symbols between them."""
    rng = random.Random(14)
    own = {name: ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(90)]
           for name, letters in {"a": "abcdeé", "b": "abdfgi", "c": "åkostu", "d": "жзиклм"}.items()}
    dictionaries = {name: " ".join(rng.choices(words, k=600)).encode() for name, words in own.items()}
    texts = [" ".join(rng.choices(own[rng.choice("abcd")], k=rng.choice([1, 3, 20, 900]))).title() + " 7!" for _ in range(60)]
    texts += ["\u2764\ufe0f 12", "\u0301", "12 \u0301", "e\u0301 1", None]
    got = by_id(language.identify(documents(spark, texts), dictionaries).select("doc_id", "language.lang"), "lang")
    for i, text in enumerate(texts):
        body = " ".join(regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())).encode()
        sizes = []
        for name in sorted(dictionaries):
            known = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            coder = zstandard.ZstdCompressor(
                level=language.LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)
            phrase = dictionaries[name][len(dictionaries[name]) // 2 :][:64] + b" "
            sizes.append((sum(len(coder.compress(body[k : k + 2048])) for k in range(0, len(body), 2048)),
                          sum(len(coder.compress(phrase + body[k:64])) for k in range(min(64, len(body)))), name))
        assert got[i] == (min(sizes)[2] if regex.search(r"\p{L}", text or "") else "und",), text


@pytest.fixture(scope="module")
def model():
    return vocabulary("piece_bpe_32k.model")


def test_pieces_vary_and_decode_to_the_same_text(spark, model):
    rng = random.Random(5)
    texts = [*odd_texts(rng), *(sentence(rng, 40) for _ in range(10))]
    docs = documents(spark, texts)
    one, two = (pieces.encode(docs, model, "doc_id", seed=s) for s in (1, 2))
    back = by_id(pieces.decode(one, model, into="back"), "back")
    assert back == {i: (t,) for i, t in enumerate(texts)}
    assert by_id(one, "piece_ids") == by_id(pieces.encode(docs, model, "doc_id", seed=1), "piece_ids")
    assert by_id(one, "piece_ids") != by_id(two, "piece_ids")
    assert pieces.encoded_documents(docs, model).filter("not lossless").count() == 0


def test_pieces_without_dropout_equal_the_library(spark, model):
    import sentencepiece

    rng = random.Random(6)
    texts = [t for t in [*odd_texts(rng), *(sentence(rng, 40) for _ in range(10))] if t and "▁" not in t]
    plain = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = by_id(pieces.encode(documents(spark, texts), model, "doc_id", dropout=0.0), "piece_ids")
    assert got == {i: (plain.encode(t),) for i, t in enumerate(texts)}


def test_remembered_segments_equal_single_ones(model):
    rng, cutter = random.Random(7), pieces.PieceModel(model)
    texts = [sentence(rng, 2).replace(" ", "") for _ in range(300)] * 3 + ["", "a", "  ", "\nword", "x" * 200]
    draws = np.random.default_rng(7).integers(0, 2**64, len(texts), np.uint64)
    for dropout in (0.0, 0.1, 0.5, 1.0):
        known = pieces.Segments(cutter, dropout)
        for _ in range(2):
            ids, counts = known.encode(texts, draws)
            single = [known.merge_drawn(t, d).tolist() for t, d in zip(texts, draws)]
            assert (ids.tolist(), counts.tolist()) == ([i for own in single for i in own], list(map(len, single)))


def test_segments_with_skips_equal_plain_merging(model):
    """Merging by trying all neighbours, best score first, then leftmost."""
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng, cutter = random.Random(8), pieces.PieceModel(model)
    for _ in range(300):
        text, skipped = " " + sentence(rng, 3), {k for k in range(60) if rng.random() < 0.2}
        parts, passed, tried = [(n, c) for n, c in enumerate(text.replace(" ", pieces.SPACE))], set(), 0
        while True:
            merges = []
            for k, (a, b) in enumerate(zip(parts, parts[1:])):
                i = library.piece_to_id(a[1] + b[1])
                if i != library.unk_id() and (a, b) not in passed:
                    merges.append((-library.get_score(i), k))
            if not merges:
                break
            k = min(merges)[1]
            if tried in skipped:
                passed.add((parts[k], parts[k + 1]))
            else:
                parts[k : k + 2] = [(parts[k][0], parts[k][1] + parts[k + 1][1])]
            tried += 1
        assert cutter.segment(text, skipped) == ([library.piece_to_id(p) for _, p in parts], tried)


def test_no_texts_no_pieces_and_no_languages(spark, model):
    none = documents(spark, [])
    assert pieces.encoded_documents(none, model).count() == 0
    assert language.language_report(none).count() == 0


def test_each_place_of_a_word_has_its_own_draws(spark, model):
    docs = documents(spark, ["international " * 2000 + "end"] * 2)
    one, two = (ids for (ids,) in by_id(pieces.encode(docs, model, "doc_id"), "piece_ids").values())
    assert one != two
    cutter, forms = pieces.PieceModel(model), [[]]
    for i in one:
        if cutter.bytes_of[i].startswith(b" "):
            forms.append([])
        forms[-1].append(i)
    assert len(set(map(tuple, forms))) > 20
    # A single merge joins these two characters, so it is skipped at the rate asked for.
    assert cutter.segment(" a")[1] == 1
    (ids,) = by_id(pieces.encode(documents(spark, ["a " * 20_000 + "a"]), model, "doc_id"), "piece_ids")[0]
    assert 0.09 < len(ids) / 20_001 - 1 < 0.11
