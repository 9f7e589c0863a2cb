"""Event-log streams: restarts and replays end where the batch jobs end."""

import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from pinlake.operators import ingest
from pinlake.sources.eventlog import TABLES
from pinlake.sources.tables import load
from pinlake.streaming import eventlog_stream
from tests.oracle import rows_of

COUNTS = ["app_id", "window_start", "tasks", "failed_tasks", "executor_run_time_ms"]


def _land(spark, lines, folder, parts):
    """Split the landed lines into files in landing-time order, one folder per part."""
    ranked = lines.withColumn("part", F.ntile(parts).over(Window.orderBy("ingested_at", "log_path",
                                                                         "line_no")))
    out = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        ranked.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _expose(parts, upto, landing):
    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(parts[:upto], start=1):
        for f in os.listdir(p):
            target = os.path.join(landing, f"p{i}-{f}")
            if f.endswith(".parquet") and not os.path.exists(target):
                os.link(os.path.join(p, f), target)


def test_incremental_ingest_restarts_equal_batch(spark, sf001, tmp_path):
    lines = load(spark, sf001, "event_log_lines")
    parts = _land(spark, lines, str(tmp_path / "parts"), 3)
    landing, root, ck = str(tmp_path / "landing"), str(tmp_path / "store"), str(tmp_path / "ck")
    for upto in (1, 2, 3):
        _expose(parts, upto, landing)
        streamed = eventlog_stream.incremental_ingest(spark, landing, root, ck)
    batch = ingest.ingest(lines, str(tmp_path / "batch"))
    cols = list(batch.columns)
    assert rows_of(streamed.select(*cols).toPandas(), cols) == rows_of(batch.toPandas(), cols)
    keys = streamed.select("log_path", "line_no")
    assert keys.count() == keys.distinct().count()
    for table in ("quarantine", "tolerated_tails", *TABLES):
        one, two = (spark.read.parquet(f"{at}/{table}") for at in (root, tmp_path / "batch"))
        if table in TABLES:
            one, two = (x.drop("batch").dropDuplicates(["log_path", "line_no"]) for x in (one, two))
        assert one.count() == two.count(), table


def test_replayed_batch_adds_nothing(spark, sf0001, tmp_path):
    lines = load(spark, sf0001, "event_log_lines")
    root = str(tmp_path / "store")
    sizes = []
    for _ in range(2):
        ingest.store_batch(lines, root, 3)
        sizes.append([spark.read.parquet(f"{root}/{t}").count() for t in ("lines", *TABLES)])
    assert sizes[0] == sizes[1] and sizes[0][0] > 0


def test_task_windows_restart_counts_once(spark, sf001, tmp_path):
    lines = load(spark, sf001, "event_log_lines")
    parts = _land(spark, lines, str(tmp_path / "parts"), 3)
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    for upto in (1, 2, 3):
        _expose(parts, upto, landing)
        got = eventlog_stream.task_windows(spark, landing, out, ck)
    want = eventlog_stream.task_windows_batch(lines)
    assert rows_of(got.toPandas(), got.columns) == rows_of(want.toPandas(), want.columns)


def test_task_windows_count_late_and_repeated_files_once(spark, sf0001, tmp_path):
    """Landing times and file times are set far apart for the test."""
    lines = load(spark, sf0001, "event_log_lines")
    first, late = _land(spark, lines, str(tmp_path / "parts"), 2)
    landing, out, ck = (str(tmp_path / d) for d in ("landing", "out", "ck"))
    os.makedirs(landing)

    def land(rows, name, file_days_ago=0):
        rows.coalesce(1).write.parquet(str(tmp_path / name))
        made = next(f for f in os.listdir(tmp_path / name) if f.endswith(".parquet"))
        at = time.time() - file_days_ago * 86_400
        os.utime(tmp_path / name / made, (at, at))
        os.link(tmp_path / name / made, os.path.join(landing, f"{name}.parquet"))
        return rows_of(eventlog_stream.task_windows(spark, landing, out, ck).toPandas(), COUNTS)

    def want(rows):
        return rows_of(eventlog_stream.task_windows_batch(rows).toPandas(), COUNTS)

    one, two = spark.read.parquet(first), spark.read.parquet(late)
    assert land(one, "first") == want(one)
    again = one.withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 60 DAYS"))
    assert land(again, "again") == want(one)
    old = two.withColumn("ingested_at", F.col("ingested_at") - F.expr("INTERVAL 400 DAYS"))
    assert land(old, "old", file_days_ago=90) == want(lines)
