"""Which versions the recorded runs read: manifests that repeat them, and what wrong data reached."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinlake.functions.columns import is_blank, utc_day
from pinlake.operators.ledger import CANONICAL_RUNS_SQL, canonical_runs
from pinlake.operators.versions import ranked_commits
from pinlake.session import cut_lineage


def latest_before(reads: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each different ``table_name, at`` of ``reads``, the table's latest commit no later than ``at``.

    Commits and reads are put in order within a table's day. What the days before
    leave is carried over by one row per day, so a busy table is not one window task.
    """
    commits = snapshots.select("table_name", F.col("committed_at").alias("at"), "snapshot_id")
    asked = reads.select("table_name", "at").distinct().withColumn("snapshot_id", F.lit(None).cast("long"))
    both = commits.unionByName(asked).withColumn("day", utc_day("at"))
    newest = F.max(F.when(F.col("snapshot_id").isNotNull(), F.struct("at", "snapshot_id"))).getField("snapshot_id")
    earlier = Window.partitionBy("table_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("table_name", "day").agg(newest.alias("newest")).select(
        "table_name", "day", F.last("newest", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("table_name", "day").orderBy("at", F.asc_nulls_last("snapshot_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("own", F.last("snapshot_id", ignorenulls=True).over(so_far)).where(F.col("snapshot_id").isNull())
    return found.join(carried, ["table_name", "day"]).select(
        "table_name", "at", F.coalesce("own", "carried").alias("latest"))


def succeeded_runs(runs: DataFrame) -> DataFrame:
    return canonical_runs(runs).where(F.col("status") == "succeeded")


def versions_read(done: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every input of the runs with the pin it was read at, and ``snapshot_id`` if that is recorded.

    An input without a pin was read at its table's latest commit when the run was
    submitted. ``place`` is its position among the run's inputs.
    """
    listed = done.select("run_id", F.col("submitted_at").alias("at"), F.posexplode("inputs").alias("place", "i")).select(
        "run_id", "at", "place", F.col("i.table").alias("table_name"), F.col("i.as_of_version").alias("pin"))
    latest = latest_before(listed.where(is_blank("pin")), snapshots)
    pinned = listed.join(latest, ["table_name", "at"], "left").withColumn(
        "pin", F.when(is_blank("pin"), F.col("latest").cast("string")).otherwise(F.col("pin")))
    recorded = snapshots.select("table_name", F.col("snapshot_id").cast("string").alias("pin"), "snapshot_id")
    return pinned.join(recorded, ["table_name", "pin"], "left").select("run_id", "place", "table_name", "pin", "snapshot_id")


def pinned_manifests(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """A manifest for every succeeded run, with each input pinned to the version that the run read.

    ``repeatable`` tells whether a rerun of it can read the same data: every pin
    is recorded, and no two inputs go by the same name in the body.
    """
    done = succeeded_runs(runs.select("run_id", "transform", "kind", "status", "body", "inputs", "output_table", "output_mode",
                                      "submitted_at", "completed_at", "recorded_at"))
    read = F.array_sort(F.collect_list(F.struct("place", "table_name", "pin", F.col("snapshot_id").isNotNull().alias("known"))))
    inputs = versions_read(done, snapshots).groupBy("run_id").agg(read.alias("read")).select(
        "run_id", F.forall("read", lambda i: i.getField("known")).alias("known"),
        F.array_distinct(F.transform("read", lambda i: F.struct(
            i.getField("table_name").alias("table"), i.getField("pin").alias("as_of_version")))).alias("pinned"))
    names = F.transform("inputs", lambda i: F.substring_index(i.getField("table"), ".", -1))
    none = F.array().cast("array<struct<table:string,as_of_version:string>>")
    return done.drop("inputs").join(inputs, "run_id", "left").withColumn("inputs", F.coalesce("pinned", none)).select(
        "run_id", "transform", F.coalesce("kind", F.lit("sql")).alias("kind"), "body", "inputs", "output_table", "output_mode",
        (F.coalesce("known", F.lit(True)) & (F.size(F.array_distinct(names)) == F.size("inputs"))).alias("repeatable"))


def submissions(manifests: DataFrame) -> DataFrame:
    """The repeatable manifests as JSON text that can be submitted, each with the run it repeats."""
    output = F.struct(F.col("output_table").alias("table"), F.col("output_mode").alias("mode")).alias("output")
    return manifests.where("repeatable").select(
        F.col("run_id").alias("rerun_of"), F.to_json(F.struct("transform", "kind", "body", "inputs", output)).alias("manifest"))


PINNED_MANIFESTS_SQL = f"""WITH {CANONICAL_RUNS_SQL},
i AS (SELECT run_id, submitted_at, generate_subscripts(inputs, 1) AS place, unnest(inputs) AS u
  FROM runs WHERE status = 'succeeded'),
p AS (SELECT run_id, place, u."table" AS t, CASE WHEN coalesce(u.as_of_version, '') <> '' THEN u.as_of_version ELSE (
    SELECT CAST(s.snapshot_id AS VARCHAR) FROM table_snapshots s WHERE s.table_name = u."table"
      AND s.committed_at <= i.submitted_at ORDER BY s.committed_at DESC, s.snapshot_id DESC LIMIT 1) END AS pin FROM i),
f AS (SELECT run_id, t, pin, min(place) AS place FROM p GROUP BY ALL),
k AS (SELECT f.*, s.snapshot_id IS NOT NULL AS known FROM f
  LEFT JOIN table_snapshots s ON s.table_name = t AND CAST(s.snapshot_id AS VARCHAR) = pin),
g AS (SELECT run_id, list({{'table': t, 'as_of_version': pin}} ORDER BY place) AS inputs,
  bool_and(known) AND count(DISTINCT regexp_extract(t, '[^.]*$')) = count(*) AS repeatable FROM k GROUP BY run_id)
SELECT run_id, transform, coalesce(kind, 'sql') AS kind, body, coalesce(g.inputs, []) AS inputs, output_table, output_mode,
  coalesce(repeatable, true) AS repeatable
FROM runs LEFT JOIN g USING (run_id) WHERE status = 'succeeded'"""


def affected_commits(runs: DataFrame, snapshots: DataFrame, faulty: Column) -> DataFrame:
    """The commits for which ``faulty`` holds, and all that were computed from them, directly or over other tables.

    A read uses its stretch of a table's history, from the last create or
    overwrite up to the commit it names. So a round only needs the first newly
    affected commit of each stretch to find the runs that used one.
    """
    commits = cut_lineage(ranked_commits(snapshots))
    place = commits.select("table_name", "snapshot_id", "base_pos", "pos")
    done = succeeded_runs(runs.select("run_id", "status", "inputs", "submitted_at", "completed_at", "recorded_at"))
    reads = cut_lineage(versions_read(done, snapshots).join(place, ["table_name", "snapshot_id"]).groupBy(
        "run_id", "table_name", "base_pos").agg(F.max("pos").alias("upto")))
    found, distance = None, 0
    frontier = cut_lineage(commits.where(faulty).withColumn("distance", F.lit(0)))
    while found is None or not frontier.isEmpty():
        found = frontier if found is None else found.unionByName(frontier)
        distance += 1
        first = frontier.groupBy("table_name", "base_pos").agg(F.min("pos").alias("first"))
        users = reads.join(first, ["table_name", "base_pos"]).where(F.col("first") <= F.col("upto")).select("run_id").distinct()
        frontier = cut_lineage(commits.join(users, "run_id", "left_semi").join(
            found.select("snapshot_id"), "snapshot_id", "left_anti").select(*commits.columns, F.lit(distance).alias("distance")))
    latest = commits.groupBy("table_name").agg(F.max("base_pos").alias("latest_base"))
    return found.join(latest, "table_name").select(
        "table_name", "snapshot_id", "committed_at", "run_id", "distance",
        (F.col("base_pos") == F.col("latest_base")).alias("current"))
