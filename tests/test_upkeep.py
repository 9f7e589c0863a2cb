"""Upkeep of versioned tables: against DuckDB, and the laws that each job keeps."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pinlake.errors import PinlakeError
from pinlake.operators import periods, pins, reads, upkeep, versions
from pinlake.plans import table_jobs, upkeep_jobs
from pinlake.sources.tables import load
from pinlake.streaming import totals_stream
from tests.oracle import compare, rows_of

CASES = {
    "snapshot_expiry": (upkeep_jobs.snapshot_expiry, upkeep.EXPIRED_SNAPSHOTS_SQL),
    "rebuild_plan": (upkeep_jobs.rebuild_plan, upkeep.REBUILD_PLAN_SQL),
    "rerun_output_check": (upkeep_jobs.rerun_output_check, upkeep.RERUN_OUTPUT_CHECK_SQL),
    "table_read_hotspots": (upkeep_jobs.table_read_hotspots, upkeep.TABLE_READ_HOTSPOTS_SQL),
    "pinned_manifests": (upkeep_jobs.pinned_manifests, pins.PINNED_MANIFESTS_SQL),
    "record_history": (upkeep_jobs.record_history, periods.RECORD_HISTORY_SQL),
    "live_table_totals": (upkeep_jobs.live_table_totals, totals_stream.LIVE_TABLE_TOTALS_SQL),
    "query_table": (table_jobs.query_table, table_jobs.QUERY_TABLE_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables {tables}")
    job, sql = CASES[name]
    ok, message = compare(job(spark, folder), folder, sql)
    assert ok, message


def test_reads_are_the_same_after_expiry_and_a_second_one_finds_nothing(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    snapshots, rows, runs = (load(spark, tables, t) for t in ("table_snapshots", "versioned_rows", "transform_runs"))
    first = upkeep.expire_snapshots(snapshots, rows, runs, str(tmp_path / "one"))
    kept, left = (spark.read.parquet(str(tmp_path / "one" / t)) for t in ("table_snapshots", "versioned_rows"))
    removed = first.agg({"rows_removed": "sum"}).first()[0]
    assert removed > 0 and left.count() == rows.count() - removed
    assert upkeep.expire_snapshots(kept, left, runs, str(tmp_path / "two")).count() == 0
    pins = upkeep.run_inputs(runs).join(
        snapshots.selectExpr("table_name", "string(snapshot_id) AS pin"), ["table_name", "pin"]).select("table_name", "pin")
    latest = snapshots.select("table_name").distinct().selectExpr("table_name", "CAST(NULL AS STRING) AS pin")
    some = [*pins.distinct().orderBy("pin").limit(4).collect(), *latest.orderBy("table_name").limit(4).collect()]
    for table, pin in some:
        before, after = (versions.read_as_of(s, r, table, pin) for s, r in ((snapshots, rows), (kept, left)))
        assert rows_of(before.toPandas(), before.columns) == rows_of(after.toPandas(), after.columns)


def test_rebuild_plan_ends_in_a_cycle(spark):
    """Two made-up transforms feed each other, a third stands apart."""
    runs = spark.createDataFrame(
        [("r1", "a", "y", "x", 5), ("r2", "b", "x", "y", 6), ("r3", "c", "z", "w", 7)],
        "run_id string, transform string, source string, output_table string, at long").selectExpr(
        "run_id", "transform", "'succeeded' AS status", "output_table", "timestamp_seconds(at) AS submitted_at",
        "array(named_struct('table', source, 'as_of_version', '')) AS inputs",
        "timestamp_seconds(at) AS completed_at", "timestamp_seconds(at) AS recorded_at")
    snapshots = spark.createDataFrame(
        [(1, "x", 5, "r1"), (2, "y", 6, "r2"), (3, "w", 7, "r3"), (4, "z", 1, None)],
        "snapshot_id long, table_name string, at long, run_id string").selectExpr(
        "snapshot_id", "table_name", "run_id", "timestamp_seconds(at) AS committed_at")
    found = {r["transform"]: (r["changed_inputs"], r["after"]) for r in upkeep.rebuild_plan(runs, snapshots).collect()}
    assert found == {"a": (["y"], ["b"]), "b": ([], ["a"])}


def test_one_call_reads_a_table(spark):
    spark.createDataFrame([(1, "x", None), (2, "y", 5.0), (3, "x", float("nan")), (4, "x", 7.0)],
                          "id int, kind string, price double").createOrReplaceTempView("prices")

    def ask(**parameters):
        return [tuple(r) for r in reads.query_table(spark, "prices", ["id"], **parameters).collect()]

    assert ask(where="kind = 'x'", order_by=["-price"], limit=2) == [(1, 3, True), (2, 4, True)]
    assert ask(where="kind = 'x'", order_by=["price"], limit=3) == [(1, 1, False), (2, 4, False), (3, 3, False)]
    assert len(ask(limit=3)) == 3 and ask(limit=0) == []
    assert ask(order_by=["id"]) == [(1,), (2,), (3,), (4,)]
    for wrong in ({"order_by": ["-cost"]}, {"order_by": ["id"], "limit": -2}):
        with pytest.raises(PinlakeError):
            ask(**wrong)
    with pytest.raises(PinlakeError):
        reads.query_table(spark, "no_such_table")


def recalled(runs, snapshots, faulty):
    """Affected commits in plain Python: every round looks at all reads of all runs again."""
    history = {}
    for s in sorted(snapshots, key=lambda s: (s["committed_at"], s["snapshot_id"])):
        history.setdefault(s["table_name"], []).append(s)

    def used(table, at):
        resets = [i for i in range(at + 1) if history[table][i]["operation"] != "append"]
        return {s["snapshot_id"] for s in history[table][max(resets, default=0):at + 1]}

    reads = {}
    for r in runs:
        if r["status"] == "succeeded":
            reads[r["run_id"]] = set()
            for i in r["inputs"]:
                commits = history.get(i["table"], [])
                if i["as_of_version"]:
                    found = [n for n, s in enumerate(commits) if str(s["snapshot_id"]) == i["as_of_version"]]
                else:
                    found = [n for n, s in enumerate(commits) if s["committed_at"] <= r["submitted_at"]][-1:]
                for n in found:
                    reads[r["run_id"]] |= used(i["table"], n)
    distance = {s["snapshot_id"]: 0 for s in snapshots if faulty(s)}
    while True:
        new = {s["snapshot_id"] for s in snapshots if s["snapshot_id"] not in distance and reads.get(s["run_id"], set()) & distance.keys()}
        if not new:
            break
        distance |= dict.fromkeys(new, max(distance.values()) + 1)
    current = set().union(*[used(t, len(commits) - 1) for t, commits in history.items()])
    return sorted((s["snapshot_id"], distance[s["snapshot_id"]], s["snapshot_id"] in current)
                  for s in snapshots if s["snapshot_id"] in distance)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_recall_equals_plain_python(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables {tables}")
    runs, snapshots = (load(spark, folder, t) for t in ("transform_runs", "table_snapshots"))
    found = upkeep_jobs.bad_data_recall(spark, folder).select("snapshot_id", "distance", "current").collect()
    first, last = (datetime.fromisoformat(t) for t in (upkeep_jobs.RECALLED_FROM, upkeep_jobs.RECALLED_UNTIL))
    want = recalled(runs.collect(), snapshots.collect(), lambda s: s["table_name"] == upkeep_jobs.RECALLED_TABLE
                    and first.timestamp() <= s["committed_at"].timestamp() < last.timestamp())
    assert sorted(map(tuple, found)) == want and max(r["distance"] for r in found) > 0


def test_live_totals_do_not_depend_on_the_order_of_arrival(spark, sf001, tmp_path):
    """Rows land before their commits, in parts, with a new call after each part."""
    tables = {t: load(spark, sf001, t) for t in ("versioned_rows", "table_snapshots")}
    landing = {t: str(tmp_path / t) for t in tables}
    for part in range(3):
        for name, table in tables.items():
            # Commits come in the opposite order of rows.
            own = part if name == "versioned_rows" else 2 - part
            table.where(F.col("snapshot_id") % 3 == own).write.mode("append").parquet(landing[name])
        found = totals_stream.live_table_totals(spark, *landing.values(), str(tmp_path / "state"), max_files_per_trigger=1)
    ok, message = compare(found, sf001, totals_stream.LIVE_TABLE_TOTALS_SQL)
    assert ok, message
