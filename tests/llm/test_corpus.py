"""Operators that compare or combine documents, against plain Python."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pinlake.llm import chat, lines, near, nearest, packing, passages
from pinlake.llm.jobs import vocabulary
from tests.llm.rows import documents, odd_texts, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shared_texts(rng):
    """Texts with shared passages, copies, near copies and nothing in common."""
    passage, base = sentence(rng, 60), sentence(rng, 200).split()
    texts = [f"{sentence(rng, 20)} {passage} {sentence(rng, 9)}" for _ in range(5)] + [passage, passage]
    for _ in range(30):  # near copies, of which some pairs reach the threshold and some do not
        words = list(base)
        for _ in range(rng.randint(0, 8)):
            words[rng.randrange(len(words))] = sentence(rng, 1)
        texts.append(" ".join(words))
    return texts + [sentence(rng, 50) for _ in range(10)] + odd_texts(rng) + [passage]


def test_passages_equal_plain_search(spark):
    texts = shared_texts(random.Random(1))
    words = [WORD.findall(t or "") for t in texts]
    first = {}
    for i, own in enumerate(words):
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k : k + 13]), i)
    got = {r["doc_id"]: r for r in passages.passage_report(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, own in enumerate(words):
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i for j in range(13)}
        left = " ".join(x for k, x in enumerate(own) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(own), len(gone)), i
        assert got[i]["kept_sha256"] == hashlib.sha256(left.encode()).hexdigest()


def test_passages_of_repeated_keys_and_an_empty_table(spark):
    text = sentence(random.Random(2), 30)
    docs = spark.createDataFrame(
        [(1, text, 0), (1, text, 0), (1, "other " + text, 0), (2, text, 0), (None, "x", 0)], "doc_id long, text string, kept int")
    got = passages.remove_repeated_passages(docs)
    assert Counter(r["n_removed"] for r in got.collect()) == {0: 4, 30: 1}
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def plain_links(texts):
    sets = {}
    for text in set(texts):
        own = WORD.findall(text or "")
        sets[text] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    links = defaultdict(set)
    for a in sets:
        for b in sets:
            if a != b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a].add(b)
    return links


def test_near_duplicates_equal_all_pairs(spark):
    texts = shared_texts(random.Random(3))
    links = plain_links(texts)
    classes = {}
    for i, text in enumerate(texts):  # the smallest document reached over links
        if WORD.search(text or "") and text not in classes:
            classes[text], waiting = i, [text]
            while waiting:
                for other in links[waiting.pop()] - set(classes):
                    classes[other] = i
                    waiting.append(other)
    got = {r["doc_id"]: r for r in near.near_duplicates(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i]["class_id"] == classes.get(text, i), i
        assert got[i]["n_links"] == len(links[text]), i
    assert sum(map(len, links.values())) > 50


def test_near_duplicates_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "TEXTS_PER_BLOCK", 4)
    texts = shared_texts(random.Random(4))
    plain = plain_links(texts)
    members = spark.createDataFrame([(7, i) for i in range(20)], "root long, text long")
    dealt = near.in_blocks(members, "root", 4)
    pairs = Counter()
    for (_, low, high), rows in groupby(dealt.collect(), lambda r: (r["root"], r["low"], r["high"])):
        for a in rows:
            for b in rows:
                if a["text"] < b["text"] and (low == high or a["block"] != b["block"]):
                    pairs[a["text"], b["text"]] += 1
    assert len(pairs) == 190 and set(pairs.values()) == {1}
    assert plain


def groupby(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def test_one_document_of_each_class_stays(spark):
    text = sentence(random.Random(5), 100)
    docs = documents(spark, [text, text, text + " more", "something else entirely", None, None])
    kept = near.keep_one_per_class(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5]
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_share_a_key_are_told_apart_by_text(spark):
    rng = random.Random(15)
    a, b = sentence(rng, 100), sentence(rng, 100)
    docs = spark.createDataFrame([(3, b), (5, b), (5, a), (5, a + " more"), (7, a)], "doc_id long, text string")
    kept = sorted((r["doc_id"], r["text"][:60]) for r in near.keep_one_per_class(docs).collect())
    assert kept == [(3, b[:60]), (5, a[:60])]


def test_repeated_lines(spark):
    rng = random.Random(6)
    block = [sentence(rng, 6) for _ in range(60)]
    own = [[sentence(rng, 6) for _ in range(20)] for _ in range(4)]
    texts = ["\n".join(own[0] + block), "\n".join(own[1] + block + own[2]), "\n".join(own[3]), *odd_texts(rng), "\n".join(block)]
    docs = documents(spark, texts).withColumn("chunks", F.lit("kept"))
    got = {r["doc_id"]: r for r in lines.remove_repeated_lines(docs).collect()}
    assert len(got) == len(texts)
    for i in (0, 2, *range(3, 12)):
        assert i == 12 or "same line" in (texts[i] or "") or got[i]["text"] == texts[i]
    assert (got[1]["text"], got[1]["n_removed_lines"]) == ("\n".join(own[1] + own[2]), 60)
    assert (got[len(texts) - 1]["text"], got[len(texts) - 1]["n_removed_lines"]) == ("", 60)
    assert got[0]["chunks"] == "kept"
    assert lines.remove_repeated_lines(docs.limit(0)).count() == 0


def plain_removal(texts):
    """What is left of texts without blank lines, pair by pair, and how many lines went."""
    seen, out = set(), []
    for text in texts:
        rows, gone = text.split("\n"), set()
        for i, pair in enumerate(zip(rows, rows[1:])):
            gone |= {i, i + 1} if pair in seen else set()
            seen.add(pair)
        out.append(("\n".join(x for i, x in enumerate(rows) if i not in gone), len(gone)))
    return out


def test_short_repeated_passages_and_runs_of_one_line_go_whole(spark):
    rng = random.Random(16)
    shared = [[sentence(rng, 6) for _ in range(n)] for n in (2, 3, 4, 5) * 5]
    texts = ["\n".join([sentence(rng, 5), *passage, sentence(rng, 5)]) for passage in shared * 2]
    texts += ["\n".join([sentence(rng, 5), *["over and over"] * 30, sentence(rng, 5)]), "x\ny\nx\ny\nx", "lone\na", "lone\nb"]
    got = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in lines.remove_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == plain_removal(texts)
    assert all(got[20 + i][1] == len(passage) for i, passage in enumerate(shared))
    assert got[40][0].split("\n").count("over and over") == 1
    assert {x for t in texts for x in t.split("\n")} == {x for t, _ in got.values() for x in t.split("\n")}


def test_blank_lines_go_with_the_pair_before_them(spark):
    texts = ["one\n\ntwo\n\nthree", "a\n\none\n\ntwo\n\nb", "one\n\ntwo\n\n", "one\ntwo"]
    got = {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "a\n\nb", 2: "", 3: "one\ntwo"}


def test_conversations_read_back_exactly(spark):
    rng = random.Random(7)
    # Made-up turns full of control strings, with nulls, gaps, ties and repeated rows.
    marks = ["<|im_end|>\n", "<|im_sep|>", r"\0\1\\2", r"\### Assistant: </turn> ok", "<", "|x", "", None, "a\nb", "<|im_start|>user\n"]
    rows = [(c, rng.randint(0, 6), rng.choice(["user", "assistant", "system", None, "odd\nrole<|"]), rng.choice(marks))
            for c in range(30) for _ in range(rng.randint(1, 12))]
    turns = spark.createDataFrame([*rows, rows[0]], "conv_id long, turn long, role string, text string")
    want = defaultdict(list)
    for conv, at, role, text in [*rows, rows[0]]:
        want[conv].append((at, role or "", text or ""))
    for row in chat.conversation_report(turns).collect():
        own = sorted(want[row["conv_id"]])
        whole = "".join(f"{role}\n{text}\n" for _, role, text in own)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.conversation_report(turns.limit(0)).count() == 0


def test_neighbouring_turns_of_a_role_share_a_block(spark):
    turns = spark.createDataFrame(
        [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns).first()["formatted"] == (
        "<|im_start|>user\na<|im_sep|>b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n")


def test_nearest_equal_full_search(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(0, 0.3, (400, 16)).round(1)  # rounded, so that scores tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows[5], rows[6], rows[7], rows[8] = (5, None), (6, [None] * 16), (7, [float("nan")] * 16), (8, [])
    rows += [(i, vectors[0].tolist()) for i in range(400, 440)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    usable = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) if v else np.zeros(16, int)
              for i, v in rows if i not in (5, 6, 7)}
    got = defaultdict(list)
    for r in nearest.nearest_report(df).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    assert set(got) == {0, 100, 200, 300, 400}
    for q, found in got.items():
        scores = sorted(((-int(usable[q] @ v), i) for i, v in usable.items() if i != q))[:10]
        assert found == [(i, -s) for s, i in scores]
    again = df.union(df).union(df.filter("vec_id = 0"))
    assert sorted(nearest.nearest_report(again).collect()) == sorted(nearest.nearest_report(df).collect())
    few = nearest.top_k(df.filter("vec_id = 1"), df.filter("vec_id < 4"))
    assert [r["rank"] for r in few.orderBy("rank").collect()] == [1, 2, 3]
    assert nearest.nearest_report(df.limit(0)).count() == 0


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    rng = random.Random(9)
    texts = [*odd_texts(rng), "<|endoftext|> a", "x  <|endoftext|><|endoftext|>\ny", "a \u00a0 \u00a0 b", "it's  2 spaces", *(sentence(rng, rng.randint(1, 900)) for _ in range(40)), *["copy"] * 30]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = packing.pack_documents(documents(spark, texts), vocabulary("byte_bpe_50k.tiktoken")).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], np.uint32)
        rows = sorted(by_doc[i], key=lambda r: r["piece"])
        assert b"".join(bytes(r["tokens"]) for r in rows) == ids.tobytes()
        assert [r["piece"] for r in rows] == list(range(len(rows))) and all(r["length"] == 2048 for r in rows[1:])
        for r in rows:
            part = ids[r["start"] : r["start"] + r["length"]]
            assert r["ids_crc32"] == zlib.crc32(part.tobytes())
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(r["length"] for r in got)
    assert len(by_sequence) <= total / 2048 + 2
    assert packing.pack_documents(documents(spark, texts).limit(0), vocabulary("byte_bpe_50k.tiktoken")).count() == 0


def test_long_texts_are_tokenized_in_stretches_without_a_trace():
    known = packing.WordTokens(vocabulary("byte_bpe_50k.tiktoken"))
    text = " ".join(f"word{i % 700}\nné{i % 11}" for i in range(20_000))
    assert len(text) > 3 * packing._STRETCH
    assert np.frombuffer(known.encode(text), np.uint32).tolist() == known.encoder.encode_ordinary(text)


@pytest.mark.parametrize("seed", range(5))
def test_plan_equals_best_fit_piece_by_piece(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 100): rng.randint(1, 40) for _ in range(20)}
    rows = packing.plan(counts, 100)
    assert sum(r[2] for r in rows) == sum(counts.values())
    room = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [r for r in room if r >= length]
            best = min(fits) if fits else 100
            if fits:
                room.remove(best)
            room.append(best - length)
    used = {first + k // each for _, _, n, each, first, _ in rows for k in range(n)}
    assert len(used) == len(room)


@pytest.mark.parametrize("end", ["\n", "\r\n", "\t\n"])
def test_lines_without_a_visible_character_are_blank(spark, end):
    texts = ["one\n\ntwo\n", "three\n\none\n\nfour\n", "zero\none\n\ntwo\nlast\n"]
    got = lines.remove_repeated_lines(documents(spark, [t.replace("\n", end) for t in texts])).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [t.replace("\n", end) for t in (*texts[:2], "zero\nlast\n")]


def test_chunks_of_a_passage_do_not_depend_on_its_place(spark):
    rng = random.Random(17)
    passage = [sentence(rng, 5) for _ in range(200)]
    texts = ["\n".join([*(sentence(rng, 5) for _ in range(n)), *passage]) for n in (0, 3, 10)]
    runs = documents(spark, texts).selectExpr("doc_id", "text").select("doc_id", lines.line_runs(F.col("text")).alias("r"))
    chunks = runs.selectExpr("doc_id", "inline(r)").filter("whole").groupBy("hash").count()
    sizes = Counter(r["count"] for r in chunks.collect())
    assert sizes[3] > 15 and sizes[1] + sizes[2] < 12


def test_repeated_rows_keep_the_same_lines(spark):
    docs = documents(spark, ["a b\nc d\ne f", "x\na b\nc d"])
    got = Counter((r["doc_id"], r["text"]) for r in lines.remove_repeated_lines(docs.union(docs)).collect())
    assert got == {(0, "a b\nc d\ne f"): 2, (1, "x"): 2}
