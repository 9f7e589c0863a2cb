"""The stages of the corpus pipeline, one after the other."""

import random

import corpus_pipeline
from tests.llm.rows import odd_texts, documents, sentence


def test_stages_act_and_keep_the_columns(spark, tmp_path):
    rng = random.Random(1)
    good = [sentence(rng, 80) for _ in range(10)]
    # A made-up address stands in the first text.
    texts = [good[0] + " joe@example.com", *good[1:], good[3], good[4] + " more", "### " * 50, *odd_texts(rng)[:8]]
    docs = documents(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert left == {0: good[0] + " <email>", **{i: good[i] for i in range(1, 10)}}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == set(range(10))
    empty = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        empty_result = stage(spark, empty, str(tmp_path))
        assert empty_result.count() == 0


def test_one_of_each_group_of_copies_stays_whole(spark, tmp_path):
    rng = random.Random(2)
    good = ["\n".join(sentence(rng, 12) for _ in range(12)) for _ in range(6)]
    shared = "\n".join(sentence(rng, 12) for _ in range(5))
    lines = good[4].split("\n")
    patchwork = "\n".join(good[0].split("\n")[:6] + good[1].split("\n")[6:])
    texts = [*good, good[0], good[1], good[0], "\n".join([*lines[:5], lines[5] + " more", *lines[6:]]), patchwork,
             good[2] + "\n" + shared, shared + "\n" + sentence(rng, 80)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    left = {r["doc_id"]: (r["text"], r["n_chars"]) for r in docs.collect()}
    assert all(text.strip() for text, _ in left.values())
    assert {i: left[i] for i in range(6)} == {i: (t, len(t)) for i, t in enumerate(good)}
    assert not set(left) & {6, 7, 8, 10}
    assert left[11][0] == shared and left[12][0] == texts[12][len(shared) + 1:]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.filter("length < 3").count() == 0
