"""Upkeep of versioned tables and their transforms: what may go, what must be rebuilt, what still reproduces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinlake.functions.columns import is_blank, utc_day
from pinlake.operators.joins import small_side
from pinlake.operators.ledger import CANONICAL_RUNS_SQL, canonical_runs, run_inputs
from pinlake.operators.versions import DIFF_COLUMNS, ranked_commits
from pinlake.session import cut_lineage

VERSION = ["table_name", "snapshot_id"]


def expired_snapshots(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Commits that neither a read of the latest version nor one at a pinned input of any run needs.

    A create or overwrite starts a new stretch of a table's history. A read uses
    its stretch up to the commit it names, so each stretch is needed up to the
    last commit that is read by name, and one aggregate finds that commit.
    """
    commits = ranked_commits(snapshots)
    pins = run_inputs(runs.select("run_id", "inputs", "recorded_at", "completed_at")).select("table_name", "pin").distinct()
    named = commits.join(
        pins, (commits.table_name == pins.table_name) & (commits.snapshot_id.cast("string") == pins.pin), "left_semi")
    latest = commits.groupBy("table_name").agg(F.max_by(F.struct("base_pos", "pos"), "pos").alias("l")).select("table_name", "l.*")
    needed = named.select("table_name", "base_pos", "pos").unionByName(latest).groupBy("table_name", "base_pos").agg(
        F.max("pos").alias("needed"))
    return commits.join(needed, ["table_name", "base_pos"], "left").where(
        F.col("needed").isNull() | (F.col("pos") > F.col("needed"))).select("table_name", "snapshot_id", "committed_at")


def expire_snapshots(snapshots: DataFrame, rows: DataFrame, runs: DataFrame, root: str) -> DataFrame:
    """Write history and rows without the expired snapshots to ``root``; returns what expired.

    ``root/table_snapshots`` and ``root/versioned_rows`` take the place of the
    tables given. Every read of a latest or pinned version finds the same rows
    in them. Rows under ids that were never recorded are kept.
    """
    expired = cut_lineage(expired_snapshots(snapshots, runs))
    gone = small_side(expired.select(*VERSION))
    snapshots.join(gone, VERSION, "left_anti").write.parquet(f"{root}/table_snapshots")
    rows.join(gone, VERSION, "left_anti").write.parquet(f"{root}/versioned_rows")
    sizes = rows.join(gone, VERSION, "left_semi").groupBy(*VERSION).agg(F.count("*").alias("n"))
    return expired.join(sizes, VERSION, "left").select(
        "table_name", "snapshot_id", "committed_at", F.coalesce("n", F.lit(0)).alias("rows_removed"))


EXPIRED_SNAPSHOTS_SQL = """WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at, snapshot_id) AS pos FROM table_snapshots),
pins AS (SELECT DISTINCT u."table" AS table_name, u.as_of_version AS pin FROM (SELECT unnest(inputs) AS u FROM transform_runs)),
reads AS (SELECT r.* FROM r JOIN pins p ON p.table_name = r.table_name AND p.pin = CAST(r.snapshot_id AS VARCHAR)
  UNION SELECT * FROM r QUALIFY pos = max(pos) OVER (PARTITION BY table_name)),
spans AS (SELECT table_name, pos AS upto, coalesce((SELECT max(b.pos) FROM r b WHERE b.table_name = s.table_name
    AND b.pos <= s.pos AND b.operation IN ('create', 'overwrite')), 1) AS since FROM reads s)
SELECT table_name, snapshot_id, committed_at, (SELECT count(*) FROM versioned_rows v
    WHERE v.table_name = r.table_name AND v.snapshot_id = r.snapshot_id) AS rows_removed
FROM r WHERE NOT EXISTS (SELECT 1 FROM spans s WHERE s.table_name = r.table_name AND r.pos BETWEEN s.since AND s.upto)"""


def rebuild_plan(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Transforms whose latest output is out of date, with the inputs that changed and what to rebuild first.

    A transform is out of date if an input has a commit newer than the version
    that its last succeeded run read, or if an out-of-date transform writes one
    of its inputs. The second rule is followed from tables to transforms and back
    until a round finds nothing new, so cycles end as well.
    """
    done = canonical_runs(runs.select("run_id", "transform", "status", "inputs", "output_table", "submitted_at",
                                      "completed_at", "recorded_at")).where(F.col("status") == "succeeded")
    last = cut_lineage(done.groupBy("transform").agg(F.max_by(
        F.struct("run_id", "output_table", "inputs", "submitted_at"), F.struct("completed_at", "run_id")).alias("l")).select(
        "transform", "l.*"))
    inputs = last.select("transform", "run_id", "submitted_at", F.explode("inputs").alias("i")).select(
        "transform", "run_id", "submitted_at", F.col("i.table").alias("table_name"), F.col("i.as_of_version").alias("pin"))
    pinned = snapshots.select("table_name", F.col("snapshot_id").cast("string").alias("pin"), "committed_at")
    # A table's newest commit of each of two writers: one of them is not the run that is looked at.
    writer = snapshots.groupBy("table_name", F.col("run_id").alias("writer")).agg(F.max("committed_at").alias("newest"))
    place = F.row_number().over(Window.partitionBy("table_name").orderBy(F.desc("newest"), "writer"))
    newest = writer.withColumn("place", place).where(F.col("place") <= 2).drop("place")
    changed = inputs.join(pinned, ["table_name", "pin"], "left").withColumn(
        "read_at", F.coalesce("committed_at", "submitted_at")).join(newest, "table_name").where(
        (F.col("newest") > F.col("read_at")) & ~F.col("writer").eqNullSafe(F.col("run_id")))
    changed = cut_lineage(changed.groupBy("transform").agg(F.array_sort(F.collect_set("table_name")).alias("changed_inputs")))

    reads = cut_lineage(inputs.select("transform", "table_name").distinct())
    writes = last.select("transform", F.col("output_table").alias("table_name"))
    outdated = frontier = changed.select("transform")
    while True:
        stale_tables = writes.join(frontier, "transform", "left_semi").select("table_name").distinct()
        frontier = cut_lineage(reads.join(stale_tables, "table_name", "left_semi").select("transform").distinct().join(
            outdated, "transform", "left_anti"))
        if frontier.isEmpty():
            break
        outdated = cut_lineage(outdated.unionByName(frontier))
    writers = writes.join(outdated, "transform", "left_semi").withColumnRenamed("transform", "first")
    after = reads.join(outdated, "transform", "left_semi").join(writers, "table_name").where(
        F.col("first") != F.col("transform")).groupBy("transform").agg(F.array_sort(F.collect_set("first")).alias("after"))
    none = F.array().cast("array<string>")
    return last.join(outdated, "transform", "left_semi").join(changed, "transform", "left").join(after, "transform", "left").select(
        "transform", "run_id", "output_table", F.coalesce("changed_inputs", none).alias("changed_inputs"),
        F.coalesce("after", none).alias("after"))


REBUILD_PLAN_SQL = f"""WITH RECURSIVE {CANONICAL_RUNS_SQL},
last AS (SELECT * FROM runs WHERE status = 'succeeded'
  QUALIFY row_number() OVER (PARTITION BY transform ORDER BY completed_at DESC NULLS LAST, run_id DESC) = 1),
i AS (SELECT transform, run_id, submitted_at, u."table" AS table_name, u.as_of_version AS pin
  FROM (SELECT *, unnest(inputs) AS u FROM last)),
c AS (SELECT DISTINCT transform, table_name FROM i WHERE EXISTS (SELECT 1 FROM table_snapshots s
  WHERE s.table_name = i.table_name AND s.run_id IS DISTINCT FROM i.run_id AND s.committed_at > coalesce(
    (SELECT max(p.committed_at) FROM table_snapshots p WHERE p.table_name = i.table_name
      AND CAST(p.snapshot_id AS VARCHAR) = i.pin), i.submitted_at))),
stale(transform) AS (SELECT transform FROM c UNION
  SELECT i.transform FROM stale JOIN last w ON w.transform = stale.transform JOIN i ON i.table_name = w.output_table)
SELECT transform, run_id, output_table,
  coalesce((SELECT list_sort(list(table_name)) FROM c WHERE c.transform = last.transform), []) AS changed_inputs,
  coalesce((SELECT list_sort(list(DISTINCT w.transform)) FROM last w JOIN i ON i.table_name = w.output_table
    WHERE i.transform = last.transform AND w.transform <> last.transform AND w.transform IN (FROM stale)), []) AS after
FROM last WHERE transform IN (FROM stale)"""


def rerun_output_check(runs: DataFrame, rows: DataFrame, columns: tuple[str, ...] = DIFF_COLUMNS) -> DataFrame:
    """Whether each succeeded rerun wrote the rows that its original wrote, repeats counted.

    Equal rows of a snapshot are counted where they are read. The counts of both
    sides of all pairs then meet in one shuffle on the row itself.
    """
    done = canonical_runs(runs.select("run_id", "rerun_of", "status", "inputs", "output_table", "output_snapshot_id",
                                      "completed_at", "recorded_at")).where(
        (F.col("status") == "succeeded") & F.col("output_snapshot_id").isNotNull())
    originals = done.select(F.col("run_id").alias("rerun_of"), F.col("output_table").alias("original_table"),
                            F.col("output_snapshot_id").alias("original_snapshot"))
    pinned = F.forall("inputs", lambda i: ~is_blank(i.getField("as_of_version")))
    pairs = cut_lineage(done.join(originals, "rerun_of").withColumn("pinned", F.coalesce(pinned, F.lit(True))))

    def written(table: str, snapshot: str, original: bool) -> Column:
        return F.struct(F.col(table).alias("table_name"), F.col(snapshot).alias("snapshot"), F.lit(original).alias("original"))

    sides = pairs.select("run_id", F.inline(F.array(
        written("original_table", "original_snapshot", True), written("output_table", "output_snapshot_id", False))))
    wanted = sides.select("table_name", "snapshot").distinct()
    snapshot = F.col("snapshot_id").cast("string").alias("snapshot")
    counted = rows.select("table_name", snapshot, *columns).join(
        small_side(wanted), ["table_name", "snapshot"], "left_semi").groupBy("table_name", "snapshot", *columns).agg(
        F.count("*").alias("n"))
    met = counted.join(sides, ["table_name", "snapshot"]).groupBy("run_id", *columns).agg(
        F.coalesce(F.sum(F.when(F.col("original"), F.col("n"))), F.lit(0)).alias("before"),
        F.coalesce(F.sum(F.when(~F.col("original"), F.col("n"))), F.lit(0)).alias("after"))
    found = met.groupBy("run_id").agg(
        F.sum("before").alias("original_rows"), F.sum("after").alias("rerun_rows"),
        F.sum(F.greatest(F.col("before") - F.col("after"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("after") - F.col("before"), F.lit(0))).alias("extra_rows"))
    counts = ["original_rows", "rerun_rows", "missing_rows", "extra_rows"]
    return pairs.join(found, "run_id", "left").select(
        "run_id", "rerun_of", "pinned", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]).withColumn(
        "reproduced", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0))


RERUN_OUTPUT_CHECK_SQL = f"""WITH {CANONICAL_RUNS_SQL},
p AS (SELECT r.run_id, r.rerun_of, r.inputs, r.output_table AS t1, r.output_snapshot_id AS s1,
    o.output_table AS t0, o.output_snapshot_id AS s0
  FROM runs r JOIN runs o ON o.run_id = r.rerun_of WHERE r.status = 'succeeded' AND o.status = 'succeeded'
    AND r.output_snapshot_id IS NOT NULL AND o.output_snapshot_id IS NOT NULL),
v AS (SELECT table_name, CAST(snapshot_id AS VARCHAR) AS s, {", ".join(DIFF_COLUMNS)} FROM versioned_rows),
m AS (SELECT run_id, count(*) FILTER (WHERE old) AS b, count(*) FILTER (WHERE NOT old) AS a FROM (
    SELECT p.run_id, true AS old, v.* FROM p JOIN v ON v.table_name = t0 AND v.s = s0
    UNION ALL SELECT p.run_id, false, v.* FROM p JOIN v ON v.table_name = t1 AND v.s = s1)
  GROUP BY run_id, {", ".join(DIFF_COLUMNS)}),
g AS (SELECT run_id, CAST(sum(b) AS BIGINT) AS b, CAST(sum(a) AS BIGINT) AS a,
    CAST(sum(greatest(b - a, 0)) AS BIGINT) AS missing, CAST(sum(greatest(a - b, 0)) AS BIGINT) AS extra FROM m GROUP BY run_id)
SELECT p.run_id, rerun_of, len(list_filter(inputs, lambda i: coalesce(i.as_of_version, '') = '')) = 0 AS pinned,
  coalesce(b, 0) AS original_rows, coalesce(a, 0) AS rerun_rows, coalesce(missing, 0) AS missing_rows,
  coalesce(extra, 0) AS extra_rows, coalesce(missing, 0) + coalesce(extra, 0) = 0 AS reproduced
FROM p LEFT JOIN g USING (run_id)"""


def table_read_hotspots(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Runs that read each versioned table per UTC day, and those that read it unpinned."""
    listed = run_inputs(runs.select("run_id", "inputs", "submitted_at", "completed_at", "recorded_at"))
    reads = listed.groupBy("table_name", "run_id", utc_day("submitted_at").alias("day")).agg(
        F.max(is_blank("pin")).alias("unpinned"))
    per_day = reads.groupBy("table_name", "day").agg(
        F.count("*").alias("reads"), F.count_if("unpinned").alias("unpinned_reads"))
    return per_day.join(snapshots.select("table_name").distinct(), "table_name", "left_semi")


TABLE_READ_HOTSPOTS_SQL = f"""WITH {CANONICAL_RUNS_SQL},
i AS (SELECT run_id, CAST(submitted_at AS DATE) AS day, u."table" AS table_name, coalesce(u.as_of_version, '') = '' AS blank
  FROM (SELECT *, unnest(inputs) AS u FROM runs))
SELECT table_name, day, count(DISTINCT run_id) AS reads, count(DISTINCT run_id) FILTER (WHERE blank) AS unpinned_reads
FROM i WHERE table_name IN (SELECT table_name FROM table_snapshots) GROUP BY table_name, day"""
