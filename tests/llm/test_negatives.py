"""Hard negatives against a search over all rows."""

import numpy as np
import pyarrow as pa
import pytest

from pinlake.llm.blocks import against_blocks
from pinlake.llm.negatives import ThresholdIndex, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label long, rank string"


@pytest.mark.parametrize("threshold", [-1e9, -50.0, 0.0, 40.0, 300.0, 2000.0, 1e9])
def test_index_finds_all_that_reach_a_threshold(threshold):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 10, (500, 21)) * (rng.random((500, 1)) < 0.9) * rng.integers(1, 4, 21)
    index = ThresholdIndex(vectors)
    for query in [*vectors[:20], np.zeros(21, int)]:
        rows, scores = index.reaching(query, threshold)
        assert rows.tolist() == np.flatnonzero(vectors @ query >= threshold).tolist()
        assert scores.tolist() == (vectors @ query)[rows].tolist()


@pytest.mark.parametrize("scale", [1, 10**4, 10**8])
def test_many_queries_are_answered_at_once_and_exactly(scale):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-99, 100, (2500, 12)) * scale + rng.integers(0, 2, (2500, 12))
    index, fits = ThresholdIndex(vectors), lambda query, row: query != row
    scores = vectors[:30] @ vectors.T
    high = np.stack([np.full(30, np.iinfo(np.int64).max), scores[:, 99]], 1)
    low = np.stack([np.full(30, np.iinfo(np.int64).min), scores[:, 99] // 2], 1)
    want = [(q, w, r, scores[q, r]) for q in range(30) for w in range(2)
            for r in [r for r in np.argsort(-scores[q], kind="stable") if r != q and low[q, w] <= scores[q, r] <= high[q, w]][:5]]
    assert index.best(vectors[:30], low, high, 5, fits).T.tolist() == [list(map(int, x)) for x in want]


def test_an_anchor_looks_for_positives_only_among_its_own_label(spark):
    rows = spark.range(900).selectExpr("id", "id % 3 AS class")
    met = against_blocks(
        rows.filter("id < 30"), rows, "asked long, held long",
        lambda block: lambda asked: pa.RecordBatch.from_pydict({
            "asked": [c for c in asked["class"].to_pylist() for _ in range(len(block))],
            "held": block["class"].to_pylist() * len(asked)}), within="class")
    assert {tuple(r) for r in met.groupBy("asked", "held").count().collect()} == {(c, c, 3000) for c in range(3)}


def plain_search(rows, every, k=5):
    usable = {i: (np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), c) for i, v, c, _ in rows
              if c is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a, (own, c) in usable.items():
        if a % every:
            continue
        scored = sorted((-int(own[: len(v)] @ v[: len(own)]), i, d) for i, (v, d) in usable.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == c][:k]:
            found = [x for x in scored if x[2] != c and 80 * -s <= 100 * -x[0] <= 100 * -s][:k]
            out |= {(a, p, rank, i, -s, -t) for rank, (t, i, _) in enumerate(found, 1)}
    return out


def test_negatives_equal_plain_search(spark):
    rng = np.random.default_rng(12)
    centres = rng.normal(0, 1, (6, 19))
    vectors = (centres[rng.integers(0, 6, 600)] + rng.normal(0, 0.7, (600, 19))).round(1)
    rows = [(i, v.tolist(), int(rng.integers(0, 3)), None) for i, v in enumerate(vectors)]
    rows[20], rows[40], rows[60] = (20, None, 1, None), (40, vectors[40].tolist(), None, None), (60, [float("nan")] * 19, 1, None)
    rows[80], rows[100], rows[7] = (80, [], 1, None), (100, [None] * 19, 1, None), (7, vectors[7][:5].tolist(), 1, None)
    rows += [(i, vectors[0].tolist(), i % 2, None) for i in range(600, 640)]
    df = spark.createDataFrame([*rows, rows[0], rows[140], (None, vectors[1].tolist(), 1, None)], SCHEMA)
    got = hard_negatives(df, df.filter("vec_id % 20 = 0"))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in got.collect()]
    want = plain_search(rows, 20)
    assert len(found) == len(set(found)) and set(found) == want and len(want) > 200
    assert len({a for a, *_ in want}) > 15


def test_no_anchors_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0], 1, None), (2, [1.0], 1, None)], SCHEMA)
    assert hard_negatives(df, df).count() == 0
    assert hard_negatives(df, df.limit(0)).count() == 0
    assert hard_negatives(df.limit(0), df).count() == 0
