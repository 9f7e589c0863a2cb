"""Job-history views against a brute-force decoding of the same event-log lines."""

import os

import pandas as pd
import pytest

from pyspark.sql import functions as F

from pinlake.plans import history_jobs as H
from pinlake.streaming import eventlog_stream
from pinlake.sources.eventlog import event_name
from pinlake.sources.tables import load
from tests import history_bruteforce as R
from tests.oracle import rows_of

CASES = {
    "history_events": R.events_per_type,
    "history_applications": R.applications,
    "history_jobs": R.jobs,
    "history_stage_attempts": R.stage_attempts,
    "history_task_quantiles": R.task_quantiles,
    "history_task_page": R.task_page,
    "history_stage_skew": R.stage_skew,
    "history_environment": R.environment,
    "history_unredacted_secrets": R.unredacted_secrets,
    "history_failed_task_reasons": R.failed_task_reasons,
    "history_concurrency_peak": R.concurrency_peak,
    "event_log_bad_lines": R.bad_lines,
    "history_executors": R.executors,
    "history_cached_rdds": R.cached_rdds,
    "history_app_summary": R.app_summary,
    "history_job_stages": R.job_stages,
    "history_stages": R.stages,
    "history_sql_executions": R.sql_executions,
    "history_executor_health": R.executor_health,
    "history_spill_stages": R.spill_stages,
    "history_rdd_distribution": R.rdd_distribution,
    "history_app_attempts": R.app_attempts,
}


@pytest.fixture(scope="module")
def ref_log(sf001):
    return R.Log(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_history_view(spark, sf001, ref_log, name):
    df = getattr(H, name)(spark, sf001)
    got = rows_of(df.toPandas(), df.columns)
    want = rows_of(pd.DataFrame(CASES[name](ref_log), columns=df.columns), df.columns)
    assert got == want


def test_cached_rdds_at_larger_scale(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    df = H.history_cached_rdds(spark, d)
    got = rows_of(df.toPandas(), df.columns)
    want = rows_of(pd.DataFrame(R.cached_rdds(R.Log(d)), columns=df.columns), df.columns)
    assert got == want and len(got) > 0


def test_every_line_is_event_or_bad(spark, sf001):
    log = H.event_log(spark, sf001)
    n_lines = load(spark, sf001, "event_log_lines").dropDuplicates(["log_path", "line_no"]).count()
    assert log.events().count() + log.bad_lines().count() == n_lines


def test_event_counts_sum_to_event_lines(spark, sf001):
    per = H.history_events(spark, sf001).groupBy("app_id").sum("n").toPandas()
    log = H.event_log(spark, sf001)
    lines = log.events().groupBy("app_id").count().toPandas()
    m = per.merge(lines, on="app_id")
    assert (m["sum(n)"] == m["count"]).all()


def test_task_windows_stream_equals_batch(spark, sf001, tmp_path):
    streamed = H.history_task_stream_windows(spark, sf001, root=str(tmp_path / "w"))
    batch = eventlog_stream.task_windows_batch(load(spark, sf001, "event_log_lines"))
    assert rows_of(streamed.toPandas(), streamed.columns) == rows_of(batch.toPandas(), batch.columns)


def test_ingest_laws(spark, sf001, tmp_path):
    out = H.event_log_ingest(spark, sf001, root=str(tmp_path / "i"))
    q = spark.read.parquet(str(tmp_path / "i" / "quarantine"))
    tails = spark.read.parquet(str(tmp_path / "i" / "tolerated_tails"))
    n_lines = load(spark, sf001, "event_log_lines").dropDuplicates(["log_path", "line_no"]).count()
    assert out.count() + q.count() + tails.count() == n_lines
    assert out.select("log_path", "line_no").distinct().count() == out.count()
    assert q.where("reason IS NULL").count() == 0


def test_executor_utilization_is_busy_over_capacity(spark, sf001):
    u = H.executor_utilization(spark, sf001).toPandas()
    ex = H.history_executors(spark, sf001).toPandas()
    ex = ex[ex.executor_id != "driver"]
    assert len(u) == len(ex)
    m = u.merge(ex, on=["app_id", "executor_id"], suffixes=("", "_x"))
    assert (m.busy_ms == m.total_duration_ms).all()
    ok = m.utilization.notna()
    assert (m.utilization[ok] >= 0).all()
    expect = m.busy_ms[ok] / (m.alive_ms[ok] * m.total_cores[ok])
    assert ((m.utilization[ok] - expect).abs() < 1e-9).all()


def scanned_files(df):
    """Scans in the plan that ran, and the files that they read."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return [line for line in plan.split("\n") if "FileScan" in line or "Scan parquet" in line]


@pytest.mark.parametrize("name", ["history_jobs", "history_stages", "history_executors", "history_sql_executions",
                                  "history_sql_metrics", "executor_utilization", "stage_runtime_anomaly",
                                  "event_log_bad_lines"])
def test_a_view_reads_the_log_once_and_runs_no_job_before(spark, sf001, name):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(name, name)
    df = getattr(H, name)(spark, sf001)
    started = tracker.getJobIdsForGroup(name)
    assert len(started) <= 1  # the schema of the table is read from one of its files
    assert len(scanned_files(df)) == 1


@pytest.mark.parametrize("name", ["history_jobs", "history_stages", "history_stage_attempts",
                                  "history_executors", "history_app_summary", "history_events",
                                  "history_cached_rdds", "history_sql_metrics",
                                  "history_environment", "event_log_bad_lines"])
def test_views_from_ingested_tables_equal_raw(spark, sf001, tmp_path_factory, name):
    from pinlake.operators import history as h
    root = str(tmp_path_factory.mktemp("ingest"))
    H.event_log_ingest(spark, sf001, root=root)
    fn = {"history_jobs": h.jobs, "history_stages": h.stages,
          "history_stage_attempts": h.stage_attempts, "history_executors": h.executors,
          "history_app_summary": h.app_summary, "history_events": h.events_per_type,
          "history_cached_rdds": h.cached_rdds, "history_sql_metrics": h.sql_metrics,
          "history_environment": h.environment, "event_log_bad_lines": h.bad_lines}[name]
    raw = fn(H.event_log(spark, sf001))
    ing = fn(H.ingested_event_log(spark, root))
    assert rows_of(ing.toPandas(), ing.columns) == rows_of(raw.toPandas(), raw.columns)


def test_application_filters_and_task_page_offset(spark, sf001):
    from pinlake.operators import history as h
    log = H.event_log(spark, sf001)
    apps = h.applications(log)
    running = h.filter_applications(apps, status="running").collect()
    assert running and all(r["status"] == "running" for r in running)
    newest = h.filter_applications(apps, limit=1).collect()
    assert len(newest) == 1 and newest[0]["start_time"] == max(r["start_time"] for r in apps.collect())
    first = h.task_page(log, offset=0, length=5).toPandas()
    second = h.task_page(log, offset=5, length=5).toPandas()
    assert first["rank"].between(1, 5).all() and second["rank"].between(6, 10).all()
    keys = ["app_id", "stage_id", "stage_attempt_id", "task_id"]
    assert first.merge(second, on=keys).empty


def test_an_event_line_is_one_whole_json_object(spark):
    """Broken lines are made up for the test."""
    lines = {
        '{"Event":"A","x":{"Event":1}}': "A", ' {"Event":"A"} ': "A", '{"Event":"A","Event":"B"}': "B",
        '{"Event":"A"}{"Event":"B"}': None, '{"Event":"A"},{"Event":"B"}': None, '{"Event":"A"} junk }': None,
        '{"Event":1,"n":{"Event":"x"}}': None, '[{"Event":"A"}]': None, '{"Event":"A","b":': None,
        '{"Event":"A"}] [{}': None, '{"Event":"A"},{"line_hash":1}] junk': None, '{"Event":"A"}}': None,
        '{"x":1}': None, '{"Event":null}': None, "": None,
    }
    found = spark.createDataFrame([(x,) for x in lines], "line string").select("line", event_name(F.col("line")))
    assert {r[0]: r[1] for r in found.collect()} == lines
