"""The history of a versioned table's rows, with the periods in which each was visible."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinlake.operators.joins import small_side
from pinlake.operators.versions import DIFF_COLUMNS, ranked_commits


def record_history(snapshots: DataFrame, rows: DataFrame, columns: tuple[str, ...] = DIFF_COLUMNS) -> DataFrame:
    """Every distinct row of every versioned table, once for each unbroken period in which it was visible.

    The rows of a commit stay visible until the next create or overwrite, so
    equal rows written between two of those make one period, found by an
    aggregate where the rows are read. Periods that follow each other without a
    commit between them are then joined. ``valid_to`` is null for rows still visible.
    """
    history = Window.partitionBy("table_name").orderBy("pos")
    stretch = Window.partitionBy("table_name", "base_pos").orderBy("pos").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    commits = ranked_commits(snapshots).withColumn("next_at", F.lead("committed_at").over(history)).select(
        "table_name", "snapshot_id", "base_pos", F.struct("pos", "committed_at").alias("since"),
        F.struct(F.last("pos").over(stretch).alias("pos"), F.last("next_at").over(stretch).alias("next_at")).alias("until"))
    row = ["table_name", *columns]
    spans = rows.select("snapshot_id", *row).join(small_side(commits), ["table_name", "snapshot_id"]).groupBy(
        *row, "base_pos").agg(F.min("since").alias("since"), F.max("until").alias("until"))
    in_order = Window.partitionBy(*row).orderBy("base_pos")
    breaks = ~F.coalesce(F.lag("until.pos").over(in_order) + 1 == F.col("since.pos"), F.lit(False))
    periods = spans.withColumn("breaks", breaks.cast("int")).withColumn("period", F.sum("breaks").over(in_order))
    return periods.groupBy(*row, "period").agg(F.min("since").alias("since"), F.max("until").alias("until")).select(
        *row, F.col("since.committed_at").alias("valid_from"), F.col("until.next_at").alias("valid_to"))


RECORD_HISTORY_SQL = f"""WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at, snapshot_id) AS pos FROM table_snapshots),
b AS (SELECT *, coalesce(max(CASE WHEN operation IN ('create', 'overwrite') THEN pos END)
    OVER (PARTITION BY table_name ORDER BY pos ROWS UNBOUNDED PRECEDING), 1) AS base_pos FROM r),
v AS (SELECT DISTINCT table_name, {", ".join(DIFF_COLUMNS)}, b.pos FROM versioned_rows JOIN r USING (table_name, snapshot_id)
  JOIN b USING (table_name) WHERE r.pos BETWEEN b.base_pos AND b.pos),
i AS (SELECT *, pos - row_number() OVER (PARTITION BY table_name, {", ".join(DIFF_COLUMNS)} ORDER BY pos) AS island FROM v),
p AS (SELECT table_name, {", ".join(DIFF_COLUMNS)}, min(pos) AS a, max(pos) + 1 AS z
  FROM i GROUP BY table_name, {", ".join(DIFF_COLUMNS)}, island)
SELECT p.table_name, {", ".join(DIFF_COLUMNS)}, f.committed_at AS valid_from, t.committed_at AS valid_to
FROM p JOIN r f ON f.table_name = p.table_name AND f.pos = a LEFT JOIN r t ON t.table_name = p.table_name AND t.pos = z"""
