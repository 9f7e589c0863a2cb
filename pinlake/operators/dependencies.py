"""Dependency walks over the run ledger.

Table dependencies and rerun links form graphs whose depth is unknown in
advance. Each walk is a loop of joins, one round per level (or per pointer
doubling), with the state checkpointed to the shared checkpoint folder after
every round so plans stay short and a lost executor costs one round. The
driver only reads a count per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinlake.functions.columns import present
from pinlake.operators.joins import small_side
from pinlake.operators.ledger import CANONICAL_RUNS_SQL, canonical_runs
from pinlake.session import cut_lineage


def table_edges(runs: DataFrame) -> DataFrame:
    """(output_table, input table, transform) of succeeded runs, distinct."""
    r = canonical_runs(runs.select("run_id", "transform", "status", "inputs", "output_table",
                                   "recorded_at", "completed_at"))
    return (
        r.where(F.col("status") == "succeeded")
        .select("transform", "output_table", F.explode("inputs").alias("i"))
        .select(F.col("output_table").alias("table_name"),
                F.col("i.table").alias("upstream_table"), "transform")
        .where(F.col("table_name").isNotNull() & F.col("upstream_table").isNotNull())
        .distinct()
    )


def table_upstream_closure(runs: DataFrame) -> DataFrame:
    """Every (table, upstream table) pair reachable, with the fewest steps."""
    edges = cut_lineage(table_edges(runs).select("table_name", "upstream_table").distinct())
    step = small_side(edges.select(F.col("table_name").alias("via"),
                                   F.col("upstream_table").alias("next")))
    known = edges.withColumn("distance", F.lit(1))
    frontier = known
    while True:  # until a round reaches nothing new
        nxt = (
            frontier.join(step, frontier.upstream_table == step.via)
            .select("table_name", F.col("next").alias("upstream_table"),
                    (F.col("distance") + 1).alias("distance"))
            .distinct()
            .join(known, ["table_name", "upstream_table"], "left_anti")
        )
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        known = cut_lineage(known.unionByName(nxt))
        frontier = nxt
    return known.select("table_name", "upstream_table", F.col("distance").cast("int"))


TABLE_UPSTREAM_CLOSURE_SQL = f"""WITH RECURSIVE {CANONICAL_RUNS_SQL},
e AS (SELECT DISTINCT output_table AS table_name, u."table" AS upstream_table
      FROM (SELECT output_table, unnest(inputs) AS u FROM runs WHERE status = 'succeeded')
      WHERE output_table IS NOT NULL AND u."table" IS NOT NULL),
c(table_name, upstream_table, distance) AS (
  SELECT table_name, upstream_table, 1 FROM e
  UNION
  SELECT c.table_name, e.upstream_table, c.distance + 1 FROM c JOIN e ON c.upstream_table = e.table_name
  WHERE c.distance < (SELECT count(*) FROM e) + 1)
SELECT table_name, upstream_table, CAST(min(distance) AS INT) AS distance FROM c GROUP BY ALL"""


def table_downstream_impact(runs: DataFrame, source_table: str) -> DataFrame:
    """Tables reachable forward from ``source_table``, their distance and writing transforms."""
    edges = cut_lineage(table_edges(runs))
    step = small_side(edges.select(F.col("upstream_table").alias("via"),
                                   F.col("table_name").alias("next")).distinct())
    spark = runs.sparkSession
    frontier = spark.createDataFrame([(source_table, 0)], "table_name string, distance int")
    reached = None
    while True:  # until a round reaches nothing new
        nxt = (
            frontier.join(step, frontier.table_name == step.via)
            .select(F.col("next").alias("table_name"), (F.col("distance") + 1).alias("distance"))
            .distinct()
        )
        if reached is not None:
            nxt = nxt.join(reached, "table_name", "left_anti")
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        reached = nxt if reached is None else cut_lineage(reached.unionByName(nxt))
        frontier = nxt
    if reached is None:
        reached = spark.createDataFrame([], "table_name string, distance int")
    src_dist = reached.where(F.col("table_name") != source_table).unionByName(
        spark.createDataFrame([(source_table, 0)], "table_name string, distance int")
    ).select(F.col("table_name").alias("upstream_table"), F.col("distance").alias("src_distance"))
    writers = (
        edges.join(src_dist, "upstream_table")
        .join(reached, "table_name")
        .where(F.col("src_distance") == F.col("distance") - 1)
        .groupBy("table_name")
        .agg(F.array_sort(F.collect_set("transform")).alias("transforms"))
    )
    return reached.join(writers, "table_name", "left").select(
        "table_name", F.col("distance").cast("int"),
        F.coalesce("transforms", F.array().cast("array<string>")).alias("transforms"),
    )


def table_downstream_impact_sql(source_table: str) -> str:
    """DuckDB statement computing the same impact set, for checking."""
    lit = source_table.replace("'", "''")
    return f"""WITH RECURSIVE {CANONICAL_RUNS_SQL},
e AS (SELECT DISTINCT u."table" AS upstream_table, output_table AS table_name, transform
      FROM (SELECT output_table, transform, unnest(inputs) AS u FROM runs WHERE status = 'succeeded')
      WHERE output_table IS NOT NULL AND u."table" IS NOT NULL),
w(table_name, distance) AS (
  SELECT '{lit}', 0
  UNION
  SELECT e.table_name, w.distance + 1 FROM w JOIN e ON e.upstream_table = w.table_name
  WHERE w.distance < (SELECT count(*) FROM e) + 1),
d AS (SELECT table_name, min(distance) AS distance FROM w WHERE distance > 0 GROUP BY table_name),
s AS (SELECT table_name AS upstream_table, distance AS src_distance FROM d WHERE table_name <> '{lit}'
      UNION ALL SELECT '{lit}', 0)
SELECT d.table_name, CAST(d.distance AS INT) AS distance,
  coalesce((SELECT list_sort(list_distinct(list(e.transform))) FROM e JOIN s USING (upstream_table)
            WHERE e.table_name = d.table_name AND s.src_distance = d.distance - 1), []) AS transforms
FROM d"""


TABLE_DOWNSTREAM_IMPACT_SQL = table_downstream_impact_sql("datalake.core.events_raw")


def rerun_chain_roots(runs: DataFrame) -> DataFrame:
    """Original run, depth and breakage of every run's rerun chain.

    Pointer jumping: every run points at its furthest known ancestor and
    each round replaces that pointer with the ancestor's own pointer, so a
    chain of length L resolves in about log2(L) rounds. A pointer that keeps
    moving after covering more links than there are runs is a cycle.
    """
    r = cut_lineage(canonical_runs(runs.select("run_id", "rerun_of", "recorded_at",
                                               "completed_at")).select("run_id", "rerun_of"))
    n_runs = r.count()
    ids = r.select(F.col("run_id").alias("parent"), F.lit(True).alias("known"))
    linked = r.join(ids, r.rerun_of == ids.parent, "left").select(
        "run_id",
        F.when(F.col("known"), F.col("rerun_of")).alias("parent"),
        (F.col("rerun_of").isNotNull() & F.col("known").isNull()).alias("dangling"),
    )
    state = cut_lineage(linked.select(
        "run_id",
        F.coalesce("parent", "run_id").alias("anc"),
        F.when(F.col("parent").isNotNull(), 1).otherwise(0).cast("long").alias("dist"),
    ))
    while True:  # distances double, so this ends even in a cycle
        look = state.select(F.col("run_id").alias("a_id"), F.col("anc").alias("a_anc"),
                            F.col("dist").alias("a_dist"))
        moved = state.join(look, state.anc == look.a_id).select(
            "run_id",
            F.col("a_anc").alias("anc"),
            F.least(F.col("dist") + F.col("a_dist"), F.lit(n_runs + 1)).alias("dist"),
            (F.col("a_anc") != F.col("anc")).alias("changed"),
        )
        moved = cut_lineage(moved)
        busy = moved.where(F.col("changed") & (F.col("dist") <= n_runs)).limit(1).count()
        state = moved.drop("changed")
        if busy == 0:
            break
    roots = linked.select(F.col("run_id").alias("anc"), F.col("dangling").alias("root_dangling"),
                          F.col("parent").isNotNull().alias("anc_has_parent"))
    out = state.join(roots, "anc", "left")
    # Settled pointers end at a run without a parent; one that settles on a run
    # with a parent has gone round a cycle.
    cycle = (F.col("dist") > n_runs) | F.col("anc_has_parent")
    return out.select(
        "run_id",
        F.when(cycle, F.lit(None)).otherwise(F.col("anc")).alias("root_run_id"),
        F.when(cycle, F.lit(None)).otherwise(F.col("dist")).cast("int").alias("depth"),
        (cycle | F.col("root_dangling")).alias("broken"),
    )


RERUN_CHAIN_ROOTS_SQL = f"""WITH RECURSIVE {CANONICAL_RUNS_SQL},
p AS (SELECT r.run_id, CASE WHEN k.run_id IS NOT NULL THEN r.rerun_of END AS parent,
        r.rerun_of IS NOT NULL AND k.run_id IS NULL AS dangling
      FROM runs r LEFT JOIN runs k ON k.run_id = r.rerun_of),
w(run_id, cur, depth) AS (
  SELECT run_id, run_id, 0 FROM p
  UNION ALL
  SELECT w.run_id, p.parent, w.depth + 1 FROM w JOIN p ON p.run_id = w.cur
  WHERE p.parent IS NOT NULL AND w.depth <= (SELECT count(*) FROM p)),
e AS (SELECT run_id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM w GROUP BY run_id)
SELECT e.run_id,
  CASE WHEN e.depth > (SELECT count(*) FROM p) THEN NULL ELSE e.cur END AS root_run_id,
  CAST(CASE WHEN e.depth > (SELECT count(*) FROM p) THEN NULL ELSE e.depth END AS INT) AS depth,
  e.depth > (SELECT count(*) FROM p) OR q.dangling AS broken
FROM e JOIN p q ON q.run_id = e.cur"""


def input_pin_staleness(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join of pinned inputs to the newest commit at submission, and the commit lag.

    Commits and run inputs are merged into one time line per table; running
    counts and ``last(..., ignorenulls)`` over it give, for every input, the
    commits at or before its submission and the newest of them without a
    range join.
    """
    r = canonical_runs(runs.select("run_id", "inputs", "submitted_at", "recorded_at",
                                   "completed_at"))
    pins = (
        r.select("run_id", "submitted_at", F.explode("inputs").alias("i"))
        .select("run_id", "submitted_at", F.col("i.table").alias("table_name"),
                F.col("i.as_of_version").alias("pin"))
        .where(present("pin"))
        .distinct()
    )
    snaps = snapshots.select("table_name", "snapshot_id", "committed_at")
    order = Window.partitionBy("table_name").orderBy("committed_at", "snapshot_id")
    ranked = snaps.withColumn("pos", F.row_number().over(order))
    pinned = pins.join(
        ranked.select("table_name", F.col("snapshot_id").alias("pinned_id"),
                      F.col("committed_at").alias("pinned_at"), F.col("pos").alias("pin_pos"),
                      F.col("snapshot_id").cast("string").alias("pin")),
        ["table_name", "pin"],
    )
    line = ranked.select(
        "table_name", F.col("committed_at").alias("t"), F.lit(0).alias("kind"),
        "snapshot_id", F.lit(None).cast("string").alias("run_id"),
        F.lit(None).cast("string").alias("pin"),
    ).unionByName(
        pinned.select("table_name", F.col("submitted_at").alias("t"), F.lit(1).alias("kind"),
                      F.lit(None).cast("long").alias("snapshot_id"), "run_id", "pin")
    )
    upto = Window.partitionBy("table_name").orderBy("t", "kind", "snapshot_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = line.select(
        "*",
        F.count("snapshot_id").over(upto).alias("seen"),
        F.last("snapshot_id", ignorenulls=True).over(upto).alias("latest_snapshot_id"),
    ).where(F.col("kind") == 1)
    return line.join(pinned, ["table_name", "run_id", "pin"]).select(
        "run_id", "table_name", "pin", "pinned_at", "latest_snapshot_id",
        F.greatest(F.col("seen") - F.col("pin_pos"), F.lit(0)).cast("long").alias("lag"),
    )


INPUT_PIN_STALENESS_SQL = f"""WITH {CANONICAL_RUNS_SQL},
p AS (SELECT DISTINCT run_id, submitted_at, i."table" AS table_name, i.as_of_version AS pin
      FROM (SELECT run_id, submitted_at, unnest(inputs) AS i FROM runs)
      WHERE i.as_of_version IS NOT NULL AND i.as_of_version <> ''),
j AS (SELECT p.*, s.snapshot_id AS pinned_id, s.committed_at AS pinned_at
      FROM p JOIN table_snapshots s ON s.table_name = p.table_name AND CAST(s.snapshot_id AS VARCHAR) = p.pin)
SELECT run_id, table_name, pin, pinned_at,
  (SELECT s.snapshot_id FROM table_snapshots s WHERE s.table_name = j.table_name AND s.committed_at <= j.submitted_at
   ORDER BY s.committed_at DESC, s.snapshot_id DESC LIMIT 1) AS latest_snapshot_id,
  (SELECT count(*) FROM table_snapshots s WHERE s.table_name = j.table_name AND s.committed_at <= j.submitted_at
     AND (s.committed_at > j.pinned_at OR (s.committed_at = j.pinned_at AND s.snapshot_id > j.pinned_id))) AS lag
FROM j"""


def ledger_snapshot_reconcile(runs: DataFrame, snapshots: DataFrame,
                              rows: DataFrame) -> DataFrame:
    """Every disagreement between the ledger, the commit history and the table data."""
    r = canonical_runs(runs.select("run_id", "status", "output_table", "output_snapshot_id",
                                   "row_count", "recorded_at", "completed_at"))
    snaps = snapshots.select(
        F.col("snapshot_id").cast("string").alias("sid"),
        F.col("table_name").alias("s_table"), F.col("run_id").alias("s_run"),
    )
    stored = rows.groupBy("snapshot_id").agg(F.count("*").alias("actual")).select(
        F.col("snapshot_id").cast("string").alias("sid"), "actual")
    ok = r.where(F.col("status") == "succeeded")
    joined = ok.join(snaps, ok.output_snapshot_id == snaps.sid, "left") \
        .join(stored, "sid", "left")
    none = F.lit(None).cast("long")

    def finding(df, issue, expected=none, actual=none):
        return df.select("run_id", F.lit(issue).alias("issue"),
                         F.col("output_snapshot_id").alias("snapshot_id"),
                         expected.alias("expected"), actual.alias("actual"))

    recorded = joined.where(F.col("s_table").isNotNull())
    parts = [
        finding(joined.where(F.col("s_table").isNull()), "snapshot_not_recorded"),
        finding(recorded.where(~F.col("s_table").eqNullSafe(F.col("output_table"))), "wrong_table"),
        finding(recorded.where(F.col("s_run").isNotNull() & (F.col("s_run") != F.col("run_id"))),
                "wrong_run"),
        finding(recorded.where(F.col("row_count") != F.coalesce("actual", F.lit(0))),
                "row_count_mismatch", F.col("row_count"), F.coalesce("actual", F.lit(0))),
        finding(r.where((F.col("status") == "failed") & present("output_snapshot_id")),
                "failed_with_snapshot"),
    ]
    ledger_ids = r.select("run_id")
    unclaimed = (
        snapshots.where(F.col("run_id").isNotNull())
        .join(ledger_ids, "run_id", "left_anti")
        .groupBy("run_id")
        .agg(F.min("snapshot_id").cast("string").alias("snapshot_id"))
        .select("run_id", F.lit("unclaimed_commit").alias("issue"), "snapshot_id",
                none.alias("expected"), none.alias("actual"))
    )
    out = parts[0]
    for p in parts[1:] + [unclaimed]:
        out = out.unionByName(p)
    return out


LEDGER_SNAPSHOT_RECONCILE_SQL = f"""WITH {CANONICAL_RUNS_SQL},
ok AS (SELECT * FROM runs WHERE status = 'succeeded'),
j AS (SELECT ok.*, s.table_name AS s_table, s.run_id AS s_run,
        (SELECT count(*) FROM versioned_rows v WHERE CAST(v.snapshot_id AS VARCHAR) = ok.output_snapshot_id) AS actual
      FROM ok LEFT JOIN table_snapshots s ON CAST(s.snapshot_id AS VARCHAR) = ok.output_snapshot_id)
SELECT run_id, 'snapshot_not_recorded' AS issue, output_snapshot_id AS snapshot_id,
  CAST(NULL AS BIGINT) AS expected, CAST(NULL AS BIGINT) AS actual FROM j WHERE s_table IS NULL
UNION ALL SELECT run_id, 'wrong_table', output_snapshot_id, NULL, NULL FROM j
  WHERE s_table IS NOT NULL AND s_table IS DISTINCT FROM output_table
UNION ALL SELECT run_id, 'wrong_run', output_snapshot_id, NULL, NULL FROM j
  WHERE s_table IS NOT NULL AND s_run IS NOT NULL AND s_run <> run_id
UNION ALL SELECT run_id, 'row_count_mismatch', output_snapshot_id, row_count, actual FROM j
  WHERE s_table IS NOT NULL AND row_count <> actual
UNION ALL SELECT run_id, 'failed_with_snapshot', output_snapshot_id, NULL, NULL FROM runs
  WHERE status = 'failed' AND output_snapshot_id IS NOT NULL AND output_snapshot_id <> ''
UNION ALL SELECT run_id, 'unclaimed_commit', CAST(min(snapshot_id) AS VARCHAR), NULL, NULL FROM table_snapshots
  WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM runs) GROUP BY run_id"""
