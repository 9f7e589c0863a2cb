"""Lineage mappers on runs built in the test, plus ingest and stream laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pinlake.operators import ledger, lineage
from pinlake.plans import lineage_jobs
from pinlake.sources.tables import load
from pinlake.streaming import lineage_stream

T0 = dt.datetime(2026, 9, 1, 12, 0, 0)


def run(run_id, transform="fold_clicks", status="succeeded", inputs=(), out="shop.marts.clicks_by_page",
        snap="90210", url="sc://cluster-a.example:7077", rerun_of=None, minute=0, kind="sql", error=None):
    # Made-up ledger records for the test.
    at = T0 + dt.timedelta(minutes=minute)
    return {"run_id": run_id, "transform": transform, "kind": kind, "status": status, "error": error,
            "inputs": [{"table": t, "as_of_version": v} for t, v in inputs], "output_table": out,
            "output_mode": "append", "output_snapshot_id": snap if status == "succeeded" else None,
            "row_count": 17 if status == "succeeded" else None, "submitted_at": at,
            "completed_at": at + dt.timedelta(seconds=30), "rerun_of": rerun_of, "remote_url": url,
            "body": "SELECT 1", "recorded_at": at + dt.timedelta(seconds=31)}


def test_ingest_twice_changes_nothing(spark, sf001, tmp_path):
    store = lineage.GraphStore(spark, str(tmp_path / "g"))
    runs = load(spark, sf001, "transform_runs")
    first = store.ingest(runs)
    n_rows, e_rows = store.node_rows().count(), store.edges().count()
    second = store.ingest(runs)
    assert first["nodes"] > 0 and second == {"nodes": 0, "edges": 0}
    assert store.node_rows().count() == n_rows and store.edges().count() == e_rows
    built = lineage.latest_nodes(lineage.graph_nodes(runs)).select("node_id", "node_type", "name")
    got = store.nodes().select("node_id", "node_type", "name")
    assert got.exceptAll(built).count() == 0 and built.exceptAll(got).count() == 0


def test_stream_restart_equals_batch(spark, sf001, tmp_path):
    runs = load(spark, sf001, "transform_runs")
    landing = tmp_path / "landing"
    parts = runs.withColumn("part", F.ntile(4).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("recorded_at", "run_id")))
    root, ck = str(tmp_path / "store"), str(tmp_path / "ck")
    for i in range(1, 5):
        parts.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(str(landing / f"p{i}"))
        src = str(tmp_path / "src")
        # Each restart sees one more landed file.
        os.makedirs(src, exist_ok=True)
        for f in os.listdir(landing / f"p{i}"):
            if f.endswith(".parquet"):
                os.link(landing / f"p{i}" / f, os.path.join(src, f"p{i}-{f}"))
        out = lineage_stream.ingest_stream(spark, src, root, ck)
    batch = lineage_jobs.lineage_ingest(spark, sf001, root=str(tmp_path / "b"))
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0
    store = lineage.GraphStore(spark, root)
    assert store.edges().count() == store.edges().distinct().count()


def test_approximate_durations_within_rank_error(spark, sf001):
    runs = load(spark, sf001, "transform_runs")
    got = {r["transform"]: r for r in ledger.run_duration_quantiles_approx(runs).collect()}
    r = ledger.canonical_runs(runs).where("completed_at IS NOT NULL").select(
        "transform", (F.unix_micros("completed_at") - F.unix_micros("submitted_at")).alias("d"))
    by = {}
    for x in r.collect():
        by.setdefault(x["transform"], []).append(x["d"] / 1e6)
    for t, vals in by.items():
        vals.sort()
        n = len(vals)
        assert got[t]["runs"] == n
        for q, col in ((0.5, "p50_s"), (0.95, "p95_s")):
            target = max(1, -(-round(q * n * 1e6) // 1_000_000))
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - got[t][col]) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
