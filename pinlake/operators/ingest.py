"""Event-log ingest: landed lines -> typed event tables, quarantine and tolerated tails.

Each batch of lines is parsed once and written under its own number, so that a
batch that runs again replaces what it wrote before::

    root/<application|job|stage|task|accumulator|executor|block|environment|sql>/batch=<n>/
    root/lines/batch=<n>/       every line: event name, summary facts, text of bad lines
    root/quarantine/            bad lines with their text and a reason
    root/tolerated_tails/       the cut last lines of logs that are still running

The table of a family has the columns of its own explicit schema and is sorted
by application, so a view reads the files of its families only, and of those
the row groups of the application it asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinlake.session import work_dir
from pinlake.sources.eventlog import EVERY_LINE, KEYS, TABLES, EventLog, decode, latest_landing

OUTPUT_COLUMNS = ("app_id", "attempt_id", "log_path", "line_no", "file_index", "event", "ingested_at")


def bad_reason(line: Column) -> Column:
    t = F.trim(line)
    return (F.when(line.isNull() | (t == ""), "blank")
            .when(F.regexp_replace(line, r"[\s\x{FEFF}]", "") == "", "byte_order_mark")
            .when(t == "null", "json_null")
            .when(~t.startswith("{"), "not_json")
            .when(F.try_parse_json(line).isNull(), "malformed_json")
            .otherwise("no_event_name"))


def _table_of(event: Column) -> Column:
    """The family an event belongs to; tasks also have rows in the table of their accumulators."""
    found = F.when(event.isNull(), F.lit("bad"))
    for name, (events, _) in TABLES.items():
        found = found.when(event.isin(*events), F.lit(name))
    return found.otherwise(F.lit("other"))


def store_batch(lines: DataFrame, root: str, batch: int) -> None:
    """Decode landed lines once and write them to the tables under ``root`` as one batch."""
    spark = lines.sparkSession
    staged_at = work_dir(spark, "decoded-events")
    decoded = latest_landing(decode(lines, (*TABLES, *EVERY_LINE))).select("r.*")
    decoded.withColumn("family", _table_of(F.col("event"))).write.partitionBy("family").parquet(staged_at)
    staged = spark.read.schema(decoded.schema.add("family", "string")).parquet(staged_at)
    keys = [*KEYS, "ingested_at", "event"]
    for name, (events, _) in TABLES.items():
        own = staged.where(F.col("family") == ("task" if name == "accumulator" else name))
        _write(own.select(*keys, f"{name}.*"), f"{root}/{name}/batch={batch}")
    _write(staged.select(*keys, *EVERY_LINE), f"{root}/lines/batch={batch}")


def _write(rows: DataFrame, path: str) -> None:
    rows.sortWithinPartitions("app_id", "log_path", "line_no").write.mode("overwrite").parquet(path)


def bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """All bad lines stored so far, with a reason and whether each is a ``tail``.

    A tail is the last line of the last file of an attempt that has not ended.
    """
    from pinlake.operators import history

    found = history.bad_lines(EventLog.from_ingested(spark, root))
    return found.select("log_path", "line_no", "line", bad_reason(F.col("line")).alias("reason"),
                        (F.col("kind") == "cut_tail").alias("tail"))


def split_bad_lines(spark: SparkSession, root: str) -> None:
    """Write ``quarantine`` and ``tolerated_tails`` anew: a later file can turn a tail into corruption."""
    found = bad_lines(spark, root)
    found.where(~F.col("tail")).drop("tail").write.mode("overwrite").parquet(f"{root}/quarantine")
    found.where(F.col("tail")).drop("tail").write.mode("overwrite").parquet(f"{root}/tolerated_tails")


def ingest(lines: DataFrame, root: str) -> DataFrame:
    """Batch ingest of all landed lines into ``root``; returns the event rows written.

    ``root`` must be new or hold what this function wrote before, which it replaces.
    """
    store_batch(lines, root, 0)
    split_bad_lines(lines.sparkSession, root)
    return event_rows(lines.sparkSession, root)


def event_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per ingested event line, the latest landing of each (log_path, line_no)."""
    return EventLog.from_ingested(spark, root).lines("bad_line").where(F.col("event").isNotNull()).select(*OUTPUT_COLUMNS)
