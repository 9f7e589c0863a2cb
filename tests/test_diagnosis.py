"""Explanations from the event log against plain Python, and on a made-up log."""

import json
import os

import pandas as pd
import pytest

from pinlake.errors import PinlakeError
from pinlake.operators import costs, diagnosis
from pinlake.plans import history_jobs as H
from pinlake.sources.eventlog import EventLog
from tests import diagnosis_bruteforce as B
from tests.history_bruteforce import Log
from tests.oracle import rows_of

CASES = {
    "application_timeline": lambda log: B.application_timeline(log, H.SHARED_SERVER),
    "job_failure_diagnosis": B.job_failure_diagnosis,
    "executor_utilization_hourly": B.executor_utilization_hourly,
    "environment_changes": B.environment_changes,
    "history_sql_plans": B.history_sql_plans,
    "job_time_breakdown": B.job_time_breakdown,
    "sql_execution_costs": B.sql_execution_costs,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables {request.param}")
    return folder, Log(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_equals_plain_python(spark, tables, name):
    df = getattr(H, name)(spark, tables[0])
    got = rows_of(df.toPandas(), df.columns)
    assert got == rows_of(pd.DataFrame(CASES[name](tables[1]), columns=df.columns), df.columns)


def test_an_unknown_application_raises(spark, sf0001):
    with pytest.raises(PinlakeError):
        H.application_timeline(spark, sf0001, "app-20260901000000-0")


def made_up_log(spark, events):
    """A log of one application, from events that the test makes up."""
    rows = [("/logs/app-1.zstd", i, json.dumps({"Event": f"SparkListener{name}", **e}), 0) for i, (name, e) in enumerate(events)]
    return EventLog.from_lines(spark.createDataFrame(rows, "log_path string, line_no long, line string, ingested_at int"))


def test_idle_spans_join_overlapping_jobs(spark):
    spans = [(0, 10), (2, 5), (10, 12), (15, 40), (20, 22), (50, None), (60, 70)]
    events = [("JobStart", {"Job ID": i, "Submission Time": a}) for i, (a, _) in enumerate(spans)]
    events += [("JobEnd", {"Job ID": i, "Completion Time": b, "Job Result": {"Result": "JobSucceeded"}})
               for i, (_, b) in enumerate(spans) if b]
    idle = diagnosis.application_timeline(made_up_log(spark, events)).filter("kind = 'idle'")
    found = {r[0]: r[1:] for r in idle.selectExpr("item_id", "unix_millis(start_time)", "unix_millis(end_time)").collect()}
    assert found == {"1": (12, 15), "2": (40, 50)}


def test_positions_have_no_gaps_between_shares(spark):
    ids = [3, 8, 9, 10, 31, 55, 1000]
    log = made_up_log(spark, [("SQLExecutionStart", {"executionId": i, "physicalPlanDescription": f"plan\n{i}"}) for i in ids])
    found = diagnosis.sql_plans(log, ids_per_share=10).orderBy("position").collect()
    assert [(r["position"], r["execution_id"], r["plan"]) for r in found] == [(n, i, f"plan\n{i}") for n, i in enumerate(ids)]


def test_running_time_is_the_same_in_slices_of_any_length(spark):
    spans = spark.createDataFrame([("a", 0, 100), ("a", 10, 20), ("a", 20, 35), ("a", 250, 260), ("b", 5, 6)], "k string, from long, to long")
    for slice_ms in (7, 50, 1000):
        found = costs.running_time(spans, ["k"], slice_ms).groupBy("k", "running").sum("ms").collect()
        assert {tuple(r) for r in found} == {("a", 1, 85), ("a", 2, 25), ("b", 1, 1)}
