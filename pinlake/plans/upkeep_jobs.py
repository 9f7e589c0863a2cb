"""Upkeep jobs over the run ledger, the commit history and the rows of versioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinlake.operators import periods, pins, upkeep
from pinlake.session import cut_lineage, work_dir
from pinlake.sources.tables import load, table_path
from pinlake.streaming import totals_stream


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, name) for name in names]


def snapshot_expiry(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the versioned tables without the snapshots nobody needs; returns what expired."""
    tables = _tables(spark, data_dir, "table_snapshots", "versioned_rows", "transform_runs")
    return upkeep.expire_snapshots(*tables, root or work_dir(spark, "expiry"))


def rebuild_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return upkeep.rebuild_plan(*_tables(spark, data_dir, "transform_runs", "table_snapshots"))


def rerun_output_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return upkeep.rerun_output_check(*_tables(spark, data_dir, "transform_runs", "versioned_rows"))


def table_read_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return upkeep.table_read_hotspots(*_tables(spark, data_dir, "transform_runs", "table_snapshots"))


def pinned_manifests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Manifests that repeat every succeeded run; the repeatable ones are written to ``root`` for submission."""
    found = cut_lineage(pins.pinned_manifests(*_tables(spark, data_dir, "transform_runs", "table_snapshots")))
    pins.submissions(found).write.parquet(f"{root or work_dir(spark, 'manifests')}/submissions")
    return found


RECALLED_TABLE, RECALLED_FROM, RECALLED_UNTIL = "datalake.core.events_raw", "2026-10-01T00:00:00Z", "2026-11-01T00:00:00Z"


def bad_data_recall(spark: SparkSession, data_dir: str, table: str = RECALLED_TABLE, since: str = RECALLED_FROM,
                    until: str = RECALLED_UNTIL) -> DataFrame:
    """All commits that the table's commits from ``since`` up to ``until`` reached."""
    at = F.col("committed_at")
    faulty = (F.col("table_name") == table) & (at >= F.lit(since).cast("timestamp")) & (at < F.lit(until).cast("timestamp"))
    return pins.affected_commits(*_tables(spark, data_dir, "transform_runs", "table_snapshots"), faulty)


def record_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the rows of all versioned tables with their periods of validity, and read them back."""
    path = f"{root or work_dir(spark, 'history')}/record_history"
    periods.record_history(*_tables(spark, data_dir, "table_snapshots", "versioned_rows")).write.parquet(path)
    return spark.read.parquet(path)


def live_table_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily totals of every versioned table, from streams of its rows and commits."""
    rows, commits = (table_path(data_dir, t) for t in ("versioned_rows", "table_snapshots"))
    return totals_stream.live_table_totals(spark, rows, commits, root or work_dir(spark, "totals"))
