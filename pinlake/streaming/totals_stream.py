"""Daily totals of versioned tables, kept up to date while rows and commits arrive.

Each batch of rows is stored as its totals per table, snapshot and day, each
batch of commits as it is, both under the number of the batch, so a replayed
batch replaces itself. Which snapshots are current is only decided when the
totals are read: rows may arrive before their commit, and an overwrite takes
replaced rows out without touching them. The tables are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinlake.functions.columns import utc_day
from pinlake.operators.versions import LATEST_VISIBLE_SQL, visible_at_latest
from pinlake.streaming.sources import read_landing


def snapshot_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("table_name", "snapshot_id", utc_day("event_time").alias("day")).agg(
        F.count("*").alias("rows"), F.sum("amount").alias("amount"))


def current_totals(totals: DataFrame, commits: DataFrame) -> DataFrame:
    """Rows and amount per table and day over the snapshots that a read of the latest version uses."""
    return totals.join(visible_at_latest(commits), ["table_name", "snapshot_id"], "left_semi").groupBy("table_name", "day").agg(
        F.sum("rows").alias("rows"), F.sum("amount").cast("decimal(28,2)").alias("amount"))


def live_table_totals(spark: SparkSession, rows_path: str, commits_path: str, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all rows and commits that landed since the last call, then give the totals.

    State and checkpoints lie under ``root``; a call after a failure goes on where the last one stopped.
    """
    kept = {"totals": (rows_path, snapshot_totals), "commits": (commits_path, lambda commits: commits)}
    for name, (path, reduce) in kept.items():
        def store(batch: DataFrame, number: int) -> None:
            reduce(batch).write.mode("overwrite").parquet(f"{root}/{name}/batch={number}")

        read_landing(spark, path, max_files_per_trigger).writeStream.foreachBatch(store).option(
            "checkpointLocation", f"{root}/checkpoints/{name}").trigger(availableNow=True).start().awaitTermination()
    return current_totals(*[spark.read.parquet(f"{root}/{name}") for name in kept])


LIVE_TABLE_TOTALS_SQL = f"""WITH {LATEST_VISIBLE_SQL}
SELECT table_name, CAST(event_time AS DATE) AS day, count(*) AS rows, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM versioned_rows JOIN vis USING (table_name, snapshot_id) GROUP BY ALL"""
