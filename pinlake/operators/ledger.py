"""The run ledger: one record appended per finished transform run.

The raw ledger may carry repeated copies of a record and, in principle,
several different records for one run. Every analysis here starts from
``canonical_runs``: one record per ``run_id``, the latest recorded. All of
them are aggregations, joins and windows over that frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinlake.errors import PinlakeError
from pinlake.functions.columns import error_class, seconds_between, utc_day

LEDGER_COLUMNS = (
    "run_id", "transform", "kind", "status", "error", "inputs", "output_table",
    "output_mode", "output_snapshot_id", "row_count", "submitted_at",
    "completed_at", "rerun_of", "remote_url", "body", "recorded_at",
)

# DuckDB: the canonical record per run, shared by the SQL checks below.
CANONICAL_RUNS_SQL = """runs AS (
  SELECT * FROM transform_runs
  QUALIFY row_number() OVER (PARTITION BY run_id
    ORDER BY recorded_at DESC, completed_at DESC NULLS LAST) = 1)"""


def canonical_runs(runs: DataFrame) -> DataFrame:
    """One record per run: the latest ``recorded_at``, then the latest ``completed_at``.

    A hash aggregate with ``max_by`` keeps one record per key without a sort;
    identical copies collapse map-side before the shuffle.
    """
    cols = [c for c in runs.columns if c != "run_id"]
    best = F.max_by(F.struct(*cols), F.struct("recorded_at", "completed_at"))
    return runs.groupBy("run_id").agg(best.alias("r")).select("run_id", "r.*")


def compact_ledger(runs: DataFrame) -> DataFrame:
    """The durable ledger: one canonical record per run, a null kind read as ``sql``."""
    out = canonical_runs(runs).withColumn("kind", F.coalesce("kind", F.lit("sql")))
    return out.select(*[c for c in runs.columns])


RUN_LEDGER_COMPACTION_SQL = f"""WITH {CANONICAL_RUNS_SQL}
SELECT run_id, transform, coalesce(kind, 'sql') AS kind, status, error, inputs,
  output_table, output_mode, output_snapshot_id, row_count, submitted_at,
  completed_at, rerun_of, remote_url, body, recorded_at
FROM runs"""


def write_compacted_ledger(runs: DataFrame, path: str) -> DataFrame:
    """Write the compacted ledger to ``path`` and return it read back.

    Compaction of its own output changes nothing, so writing again replaces
    the table with the same rows; the write is a single overwrite commit.
    """
    compact_ledger(runs).write.mode("overwrite").parquet(path)
    return runs.sparkSession.read.parquet(path)


def list_runs(runs: DataFrame, transform: str | None = None, limit: int = 100) -> DataFrame:
    """Runs newest completion first (nulls last, then run id), with the total before the limit."""
    if limit < 0:
        raise PinlakeError("invalid", "limit must not be negative")
    r = canonical_runs(runs.select("run_id", "transform", "status", "completed_at",
                                   "recorded_at"))
    if transform is not None:
        r = r.where(F.col("transform") == transform)
    # One number: the matching runs before the limit, counted by one aggregate.
    total = r.agg(F.count("*").alias("total")).collect()[0]["total"]
    order = Window.orderBy(F.col("completed_at").desc_nulls_last(), F.col("run_id").asc())
    # The ordered limit plans as TakeOrderedAndProject: each task keeps its own
    # top rows, so only limit x tasks rows reach the final sort.
    top = r.orderBy(F.col("completed_at").desc_nulls_last(), F.col("run_id").asc()).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", "run_id", "transform", "status", "completed_at",
                         F.lit(total).cast("long").alias("total"))


LIST_RUNS_SQL = f"""WITH {CANONICAL_RUNS_SQL},
m AS (SELECT * FROM runs WHERE transform = 'sessionize_hourly')
SELECT CAST(row_number() OVER (ORDER BY completed_at DESC NULLS LAST, run_id) AS INT) AS rank,
  run_id, transform, status, completed_at, (SELECT count(*) FROM m) AS total
FROM m ORDER BY completed_at DESC NULLS LAST, run_id LIMIT 100"""


def transform_failure_rates(runs: DataFrame) -> DataFrame:
    r = canonical_runs(runs)
    return r.groupBy("transform").agg(
        F.count("*").alias("runs"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        (F.count(F.when(F.col("status") == "failed", 1)) / F.count("*")).alias("failure_rate"),
        F.count("rerun_of").alias("reruns"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
    )


TRANSFORM_FAILURE_RATES_SQL = f"""WITH {CANONICAL_RUNS_SQL}
SELECT transform, count(*) AS runs, count(*) FILTER (WHERE status = 'failed') AS failed,
  CAST(count(*) FILTER (WHERE status = 'failed') AS DOUBLE) / count(*) AS failure_rate,
  count(rerun_of) AS reruns, min(submitted_at) AS first_submitted,
  max(submitted_at) AS last_submitted
FROM runs GROUP BY transform"""


def transform_failure_streaks(runs: DataFrame) -> DataFrame:
    """Longest stretch of consecutive failed runs per transform (gaps and islands).

    Two row numbers over the transform's submission order differ by a constant
    along each island of failures; grouping on that difference yields the
    streaks without any self-join.
    """
    r = canonical_runs(runs.select("run_id", "transform", "status", "submitted_at",
                                   "recorded_at", "completed_at"))
    by_time = Window.partitionBy("transform").orderBy("submitted_at", "run_id")
    r = r.withColumn("pos", F.row_number().over(by_time))
    failed = r.where(F.col("status") == "failed")
    by_fail = Window.partitionBy("transform").orderBy("pos")
    failed = failed.withColumn("island", F.col("pos") - F.row_number().over(by_fail))
    streaks = failed.groupBy("transform", "island").agg(
        F.count("*").alias("length"),
        F.min("pos").alias("first_pos"),
        F.min_by("run_id", "pos").alias("streak_start"),
        F.max_by("run_id", "pos").alias("streak_end"),
    )
    best = F.max_by(
        F.struct("length", "streak_start", "streak_end"),
        F.struct(F.col("length"), -F.col("first_pos")),
    )
    return streaks.groupBy("transform").agg(
        best.alias("b"), F.count("*").cast("int").alias("streaks")
    ).select(
        "transform",
        F.col("b.length").cast("int").alias("longest"),
        "b.streak_start",
        "b.streak_end",
        "streaks",
    )


TRANSFORM_FAILURE_STREAKS_SQL = f"""WITH {CANONICAL_RUNS_SQL},
p AS (SELECT *, row_number() OVER (PARTITION BY transform ORDER BY submitted_at, run_id) AS pos FROM runs),
f AS (SELECT *, pos - row_number() OVER (PARTITION BY transform ORDER BY pos) AS island FROM p WHERE status = 'failed'),
s AS (SELECT transform, island, count(*) AS length, min(pos) AS first_pos,
        arg_min(run_id, pos) AS streak_start, arg_max(run_id, pos) AS streak_end FROM f GROUP BY transform, island),
k AS (SELECT *, row_number() OVER (PARTITION BY transform ORDER BY length DESC, first_pos) AS rk,
        count(*) OVER (PARTITION BY transform) AS streaks FROM s)
SELECT transform, CAST(length AS INT) AS longest, streak_start, streak_end, CAST(streaks AS INT) AS streaks
FROM k WHERE rk = 1"""


def error_classes(runs: DataFrame) -> DataFrame:
    r = canonical_runs(runs.select("run_id", "transform", "status", "error",
                                   "recorded_at", "completed_at"))
    return (
        r.where(F.col("status") == "failed")
        .select(error_class("error").alias("error_class"), "transform")
        .groupBy("error_class", "transform")
        .agg(F.count("*").alias("runs"))
    )


ERROR_CLASSES_SQL = f"""WITH {CANONICAL_RUNS_SQL}
SELECT CASE
    WHEN error IS NULL THEN 'OTHER'
    WHEN regexp_matches(error, '^\\[[^\\]]*\\]') THEN regexp_extract(error, '^\\[([^\\]]*)\\]', 1)
    WHEN regexp_extract(error, '([A-Za-z_$][A-Za-z0-9_$]*(\\.[A-Za-z_$][A-Za-z0-9_$]*)*\\.[A-Za-z_$][A-Za-z0-9_$]*(Exception|Error))\\b', 1) <> ''
      THEN regexp_extract(error, '([A-Za-z_$][A-Za-z0-9_$]*(\\.[A-Za-z_$][A-Za-z0-9_$]*)*\\.[A-Za-z_$][A-Za-z0-9_$]*(Exception|Error))\\b', 1)
    ELSE 'OTHER' END AS error_class,
  transform, count(*) AS runs
FROM runs WHERE status = 'failed' GROUP BY ALL"""


def run_activity_rollup(runs: DataFrame) -> DataFrame:
    """Runs, failures and rows written by transform, status and UTC day, with subtotals."""
    r = canonical_runs(runs.select("run_id", "transform", "status", "submitted_at",
                                   "row_count", "recorded_at", "completed_at"))
    r = r.withColumn("day", utc_day("submitted_at"))
    g = r.groupingSets(
        [["transform", "status", "day"], ["transform", "status"], ["transform"], []],
        "transform", "status", "day",
    ).agg(
        F.grouping_id().alias("gid"),
        F.count("*").alias("runs"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("rows_written"),
    )
    level = (
        F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1)
        .when(F.col("gid") == 3, 2).otherwise(3).cast("int")
    )
    return g.select("transform", "status", "day", level.alias("grouping_level"),
                    "runs", "failed", "rows_written")


RUN_ACTIVITY_ROLLUP_SQL = f"""WITH {CANONICAL_RUNS_SQL},
d AS (SELECT *, CAST(timezone('UTC', submitted_at) AS DATE) AS day FROM runs)
SELECT transform, status, day,
  CAST(CASE grouping(transform, status, day) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INT) AS grouping_level,
  count(*) AS runs, count(*) FILTER (WHERE status = 'failed') AS failed,
  CAST(coalesce(sum(row_count), 0) AS BIGINT) AS rows_written
FROM d GROUP BY GROUPING SETS ((transform, status, day), (transform, status), (transform), ())"""


def run_duration_quantiles_approx(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of run duration per transform.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches after the shuffle; its rank error is at most n/accuracy.
    """
    r = canonical_runs(runs.select("run_id", "transform", "submitted_at", "completed_at",
                                   "recorded_at"))
    d = r.where(F.col("completed_at").isNotNull()).select(
        "transform", seconds_between("submitted_at", "completed_at").alias("d")
    )
    q = F.percentile_approx("d", [0.5, 0.95], accuracy)
    return d.groupBy("transform").agg(F.count("*").alias("runs"), q.alias("q")).select(
        "transform", "runs", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s")
    )


def transform_latest_success(runs: DataFrame) -> DataFrame:
    r = canonical_runs(runs).where(F.col("status") == "succeeded")
    pick = F.max_by(
        F.struct("run_id", "completed_at", "output_table", "output_snapshot_id", "row_count"),
        F.struct("completed_at", "run_id"),
    )
    return r.groupBy("transform").agg(pick.alias("p")).select("transform", "p.*")


TRANSFORM_LATEST_SUCCESS_SQL = f"""WITH {CANONICAL_RUNS_SQL}
SELECT transform, run_id, completed_at, output_table, output_snapshot_id, row_count
FROM runs WHERE status = 'succeeded'
QUALIFY row_number() OVER (PARTITION BY transform ORDER BY completed_at DESC NULLS LAST, run_id DESC) = 1"""


def transform_fan_in_out(runs: DataFrame) -> DataFrame:
    """Distinct tables read and written per transform over all its runs.

    Inputs are exploded and de-duplicated per (transform, table) before any
    set is built, so a transform with very many runs never gathers more than
    its distinct table names into one row.
    """
    r = canonical_runs(runs.select("run_id", "transform", "inputs", "output_table",
                                   "recorded_at", "completed_at"))
    ins = (
        r.select("transform", F.explode("inputs").alias("i"))
        .select("transform", F.col("i.table").alias("t"))
        .where(F.col("t").isNotNull())
        .distinct()
        .groupBy("transform")
        .agg(F.array_sort(F.collect_list("t")).alias("input_tables"))
    )
    outs = r.groupBy("transform").agg(
        F.array_sort(F.collect_set("output_table")).alias("output_tables"),
        F.count("*").alias("runs"),
    )
    empty = F.array().cast("array<string>")
    return outs.join(ins, "transform", "left").select(
        "transform",
        F.coalesce("input_tables", empty).alias("input_tables"),
        F.size(F.coalesce("input_tables", empty)).cast("int").alias("n_inputs"),
        "output_tables",
        "runs",
    )


TRANSFORM_FAN_IN_OUT_SQL = f"""WITH {CANONICAL_RUNS_SQL},
i AS (SELECT transform, list_sort(list_distinct(list(u."table"))) AS input_tables
      FROM (SELECT transform, unnest(inputs) AS u FROM runs) GROUP BY transform),
o AS (SELECT transform, list_sort(list_distinct(list(output_table))) AS output_tables, count(*) AS runs
      FROM runs GROUP BY transform)
SELECT o.transform, coalesce(i.input_tables, []) AS input_tables,
  CAST(len(coalesce(i.input_tables, [])) AS INT) AS n_inputs, output_tables, runs
FROM o LEFT JOIN i USING (transform)"""


def run_inputs(runs: DataFrame) -> DataFrame:
    """One row per listed input of each canonical run: run columns plus table, pin and position."""
    return canonical_runs(runs).select(
        "*", F.posexplode("inputs").alias("input_pos", "input")
    ).select(
        "*", F.col("input.table").alias("table_name"),
        F.col("input.as_of_version").alias("pin"),
    ).drop("input")


def stale_rerun_inputs(runs: DataFrame) -> DataFrame:
    r = canonical_runs(runs.select("run_id", "rerun_of", "inputs", "submitted_at",
                                   "recorded_at", "completed_at"))
    originals = r.select(F.col("run_id").alias("rerun_of"),
                         F.col("submitted_at").alias("original_submitted_at"))
    unpinned = (
        r.where(F.col("rerun_of").isNotNull())
        .select("run_id", "rerun_of", F.col("submitted_at").alias("rerun_submitted_at"),
                F.explode("inputs").alias("i"))
        .where(F.col("i.as_of_version").isNull() | (F.length("i.as_of_version") == 0))
        .select("run_id", "rerun_of", F.col("i.table").alias("table_name"), "rerun_submitted_at")
        .dropDuplicates(["run_id", "table_name"])
    )
    return unpinned.join(originals, "rerun_of").select(
        "run_id", "rerun_of", "table_name", "original_submitted_at", "rerun_submitted_at"
    )


STALE_RERUN_INPUTS_SQL = f"""WITH {CANONICAL_RUNS_SQL},
u AS (SELECT DISTINCT run_id, rerun_of, i."table" AS table_name, submitted_at AS rerun_submitted_at
      FROM (SELECT run_id, rerun_of, submitted_at, unnest(inputs) AS i FROM runs WHERE rerun_of IS NOT NULL)
      WHERE i.as_of_version IS NULL OR i.as_of_version = '')
SELECT u.run_id, u.rerun_of, u.table_name, o.submitted_at AS original_submitted_at, u.rerun_submitted_at
FROM u JOIN runs o ON o.run_id = u.rerun_of"""
