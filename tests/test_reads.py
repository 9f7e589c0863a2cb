"""Table reads on small frames built in the test, odd rows included."""

import datetime as dt

import pytest

from pinlake.errors import PinlakeError
from pinlake.operators import reads
from pinlake.plans import table_jobs


@pytest.fixture()
def small(spark):
    rows = [(1, "a", 5.0), (2, "b", None), (3, None, 7.0), (3, None, 7.0), (4, "d", 1.0)]
    return spark.createDataFrame(rows, "id int, name string, v double")


def test_bounded_result_flag(small):
    assert reads.bounded_result(small, 5).where("truncated").count() == 0
    assert reads.bounded_result(small, 5).count() == 5
    r = reads.bounded_result(small, 3).collect()
    assert len(r) == 3 and all(x["truncated"] for x in r)
    assert reads.bounded_result(small.limit(0), 3).count() == 0


def test_top_k_order_and_ties(small):
    r = reads.top_k(small, ["-v", "id"], 10).collect()
    assert [x["v"] for x in r] == [7.0, 7.0, 5.0, 1.0, None]
    assert [x["rank"] for x in r] == [1, 2, 3, 4, 5]
    r = reads.top_k(small, ["name"], 2).collect()
    assert [x["name"] for x in r] == [None, None]


def test_project_and_filter(small):
    assert reads.project(small, []).columns == small.columns
    with pytest.raises(PinlakeError):
        reads.project(small, ["nope"])
    assert reads.filter_rows(small, "v > 2").count() == 3
    assert reads.filter_rows(small, "  ").count() == 5


def test_count_and_profile(small):
    assert reads.count_rows(small, "v IS NULL").collect()[0]["n"] == 1
    p = {r["column_name"]: r for r in reads.column_profile(small).collect()}
    assert p["name"]["nulls"] == 2 and p["v"]["nulls"] == 1 and p["id"]["rows"] == 5
    assert [p[c]["position"] for c in ("id", "name", "v")] == [1, 2, 3]


def test_summary_exact_parts(spark, sf001):
    s = {r["statistic"]: r for r in table_jobs.summarize_table(spark, sf001).collect()}
    import duckdb
    con = duckdb.connect()
    want = con.execute(
        f"SELECT count(amount), avg(amount), stddev_samp(amount), min(amount), max(amount) "
        f"FROM '{sf001}/versioned_rows.parquet'").fetchone()
    assert s["count"]["amount"] == want[0]
    assert abs(s["mean"]["amount"] - float(want[1])) < 1e-6
    assert abs(s["stddev"]["amount"] - float(want[2])) < 1e-6
    assert s["min"]["amount"] == float(want[3]) and s["max"]["amount"] == float(want[4])
    vals = sorted(float(x[0]) for x in con.execute(
        f"SELECT amount FROM '{sf001}/versioned_rows.parquet' WHERE amount IS NOT NULL").fetchall())
    n = len(vals)
    for stat, p in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        target = max(1, -(-int(p * n * 1000) // 1000))
        ranks = [i + 1 for i, x in enumerate(vals) if x == s[stat]["amount"]]
        assert any(abs(r - target) <= 0.01 * n for r in ranks)


def test_sql_query_single_statement(spark, sf001):
    assert table_jobs.sql_query(spark, sf001).count() > 0
    with pytest.raises(PinlakeError):
        table_jobs.sql_query(spark, sf001, "SELECT 1; SELECT 2")
    assert table_jobs.sql_query(spark, sf001, "SELECT 1 AS one;").collect()[0]["one"] == 1


def test_unknown_table_raises(spark, sf001):
    with pytest.raises(PinlakeError):
        table_jobs.table_scan(spark, sf001, "no_such_table")


def test_time_types_survive(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 9, 1, 0, 0, 1),)], "t timestamp")
    assert reads.top_k(df, ["t"], 1).collect()[0]["t"] == dt.datetime(2026, 9, 1, 0, 0, 1)
