"""Event logs as a stream: incremental ingest and hourly task throughput.

``incremental_ingest`` stores each micro-batch exactly like the batch ingest,
under the number of the batch, so a replayed batch replaces itself. Readers keep
the latest landing of each line, so a file that lands again adds nothing.

``task_windows`` keeps one small row per TaskEnd line of every batch and
counts them per application and UTC hour of their finish when read, each line
once. However late a file lands, or lands again, the counts equal those of a
batch run; a batch replayed after a restart only adds rows that are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinlake.operators import ingest
from pinlake.sources.eventlog import event_name, path_columns
from pinlake.streaming.sources import read_landing


def incremental_ingest(spark: SparkSession, lines_path: str, root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None):
    """Ingest every landed file not yet processed, then stop (``availableNow``).

    Rerun it whenever new files land; the checkpoint remembers which files
    were processed.
    """
    stream = read_landing(spark, lines_path, max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(lambda batch, number: ingest.store_batch(batch, root, number))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    ingest.split_bad_lines(spark, root)
    return ingest.event_rows(spark, root)


def task_ends(lines: DataFrame) -> DataFrame:
    """One row per TaskEnd line: where it stands, its application, finish, failure and run time."""
    ev = lines.where(F.col("line").contains("SparkListenerTaskEnd")).withColumn(
        "event_full", event_name(F.col("line"))).where(
        F.regexp_replace("event_full", r"^.*\.", "") == "SparkListenerTaskEnd")
    schema = ("`Task Info` STRUCT<`Finish Time`: BIGINT, `Failed`: BOOLEAN, `Killed`: BOOLEAN>, "
              "`Task Metrics` STRUCT<`Executor Run Time`: BIGINT>")
    t = ev.select("log_path", "line_no", path_columns(F.col("log_path"))[0],
                  F.from_json("line", schema).alias("e"))
    failed = (F.coalesce(F.col("e.`Task Info`.`Failed`"), F.lit(False))
              & ~F.coalesce(F.col("e.`Task Info`.`Killed`"), F.lit(False)))
    return t.select(
        "log_path", "line_no", "app_id", F.timestamp_millis("e.`Task Info`.`Finish Time`").alias("finished"),
        failed.alias("failed"), F.coalesce(F.col("e.`Task Metrics`.`Executor Run Time`"), F.lit(0)).alias("rt"))


def hourly_tasks(ends: DataFrame) -> DataFrame:
    """Tasks, failures and run time per application and finish hour; repeated lines count once."""
    return ends.dropDuplicates(["log_path", "line_no"]).groupBy(
        "app_id", F.window("finished", "1 hour").alias("w")).agg(
        F.count("*").alias("tasks"), F.count_if("failed").alias("failed_tasks"),
        F.sum("rt").cast("long").alias("executor_run_time_ms")).select(
        "app_id", F.col("w.start").alias("window_start"), "tasks", "failed_tasks", "executor_run_time_ms")


def task_windows(spark: SparkSession, lines_path: str, ends_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Store the task ends of all newly landed files under ``ends_path``, then count all stored ones."""
    stream = read_landing(spark, lines_path, max_files_per_trigger)
    q = (stream.writeStream
         .foreachBatch(lambda batch, _id: task_ends(batch).write.mode("append").parquet(ends_path))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return hourly_tasks(spark.read.parquet(ends_path))


def task_windows_batch(lines: DataFrame) -> DataFrame:
    """The same counts in batch."""
    return hourly_tasks(task_ends(lines))
