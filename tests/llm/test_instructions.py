"""Packing under several limits: every token once, no limit broken, no padding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from pinlake.llm.instructions import Limits, Packer, Piece, pack_examples
from pinlake.llm.jobs import vocabulary
from tests.llm.rows import documents, odd_texts, sentence


def packed(lengths, limits, waiting=50):
    """Sequences of made-up examples, given as (tokens, tokens of the prompt)."""
    packer, out = Packer(limits, waiting), []
    for i, (n, prompt) in enumerate(lengths):
        out += packer.add(Piece(i, b"", 0, n, prompt))
    return out + list(packer.finish())


@pytest.mark.parametrize("limits", [Limits(100, 7, 100), Limits(128, 100, 40), Limits(100, 1, 1), Limits(64, 3, 20)])
def test_limits_hold_and_every_token_has_one_place(limits):
    rng = random.Random(str(limits))
    lengths = [(n, rng.randint(0, n)) for n in (rng.choice([1, 2, 5, 30, 99, 100, 101, 700]) for _ in range(400))]
    places = defaultdict(list)
    for pieces in packed(lengths, limits):
        demand = np.sum([p.demand() for p in pieces], 0)
        assert (demand <= [limits.tokens, limits.segments, limits.loss_tokens]).all()
        assert demand[0] == limits.tokens or demand[0] & demand[0] - 1 == 0
        for p in pieces:
            places[p.key].append((p.start, p.end))
    for i, (n, _) in enumerate(lengths):
        own = sorted(places[i])
        assert [a for a, _ in own] == [0, *(b for _, b in own[:-1])] and own[-1][1] == n


def test_prompts_and_answers_share_sequences():
    """Long prompts and long answers are made up so that only a mix of both uses all limits."""
    lengths = [(50, 50)] * 100 + [(50, 0)] * 100
    sequences = packed(lengths, Limits(100, 2, 50), waiting=200)
    assert len(sequences) == 100


def test_packed_documents_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    rng = random.Random(19)
    texts = [*odd_texts(rng), "<|endoftext|> a", *(sentence(rng, rng.randint(1, 900)) for _ in range(40)), *["copy"] * 30]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = documents(spark, texts).withColumnRenamed("source", "start")
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in pack_examples(docs, vocabulary("byte_bpe_50k.tiktoken")).collect():
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], np.uint32)
        rows = sorted(by_doc[i], key=lambda r: r["start"])
        assert b"".join(bytes(r["tokens"]) for r in rows) == ids.tobytes()
        for r in rows:
            part = ids[r["start"] : r["start"] + r["length"]]
            assert (r["ids_crc32"], r["doc_tokens"]) == (zlib.crc32(part.tobytes()), len(ids))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048 and end & end - 1 == 0


def test_prompts_bear_no_loss_and_an_empty_table_gives_no_rows(spark):
    # Made-up chat turns.
    rows = [("a", "How many?", "Three."), ("a", "How many?", "Three."), (None, None, None)]
    examples = spark.createDataFrame(rows, "id string, question string, answer string")
    got = pack_examples(examples, vocabulary("byte_bpe_50k.tiktoken"), "id", "answer", "question").collect()
    tokens = defaultdict(int)
    loss = defaultdict(int)
    for r in got:
        tokens[r["id"]] += r["length"]
        loss[r["id"]] += r["loss_tokens"]
    assert (tokens, loss) == ({"a": 12, None: 1}, {"a": 6, None: 1})
    assert pack_examples(examples.limit(0), vocabulary("byte_bpe_50k.tiktoken"), "id", "answer").count() == 0
