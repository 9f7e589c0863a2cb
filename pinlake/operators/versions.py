"""Versioned tables on plain Parquet.

A versioned table is the set of its data rows tagged with ``snapshot_id``
plus a commit history (``table_snapshots``). The rows visible at snapshot S
of table T are those of T's recorded snapshots committed no later than S and
no earlier than T's latest ``create`` or ``overwrite`` at or before S. Rows
under an id that was never recorded (a failed write) are never visible, and a
pinned read never changes after later commits.

Commit order within a table is ``(committed_at, snapshot_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinlake.errors import PinlakeError
from pinlake.operators.joins import hinted, small_side

RESETS = ("create", "overwrite")

# DuckDB: visible (table, snapshot) pairs at every table's latest commit, for checks.
LATEST_VISIBLE_SQL = """ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at, snapshot_id) AS pos,
    count(*) OVER (PARTITION BY table_name) AS n FROM table_snapshots),
base AS (SELECT table_name, coalesce(max(pos) FILTER (WHERE operation IN ('create', 'overwrite')), 1) AS base_pos
  FROM ranked GROUP BY table_name),
vis AS (SELECT r.table_name, r.snapshot_id FROM ranked r JOIN base b USING (table_name) WHERE r.pos >= b.base_pos)"""


def ranked_commits(snapshots: DataFrame) -> DataFrame:
    """Commits with their 1-based position in the table's history and the
    position of the create or overwrite they build on (1 when none precedes)."""
    order = Window.partitionBy("table_name").orderBy("committed_at", "snapshot_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = snapshots.select("table_name", "snapshot_id", "operation", "committed_at", "run_id")
    s = s.withColumn("pos", F.row_number().over(order))
    reset_pos = F.when(F.col("operation").isin(*RESETS), F.col("pos"))
    return s.withColumn(
        "base_pos", F.coalesce(F.max(reset_pos).over(upto), F.lit(1)))


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Each table's newest commit: greatest ``committed_at``, ties to the greater id."""
    best = F.max_by(F.struct("snapshot_id", "operation", "committed_at"),
                    F.struct("committed_at", "snapshot_id"))
    return snapshots.groupBy("table_name").agg(best.alias("b")).select(
        "table_name", "b.snapshot_id", "b.operation", "b.committed_at")


LATEST_SNAPSHOT_SQL = """SELECT table_name, snapshot_id, operation, committed_at FROM table_snapshots
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) = 1"""


def resolve_pin(snapshots: DataFrame, table: str, pin: str | int | None) -> dict:
    """The snapshot a pin names, the range of ids visible at it and an upper bound on their count.

    ``pin`` is snapshot id text; null or empty means the table's latest
    commit. An unknown table, a pin that is not an integer or not a recorded
    snapshot of the table raises. Snapshot ids rise with commit time within a
    table, so commit order is id order and one aggregate over the table's
    commit metadata answers everything; no data rows are read.
    """
    commits = snapshots.where(F.col("table_name") == table)
    if pin is None or (isinstance(pin, str) and pin == ""):
        target = F.max("snapshot_id")
        found = commits.agg(target.alias("t")).collect()[0]["t"]
        if found is None:
            raise PinlakeError("not_found", f"table {table!r} has no recorded snapshot")
        pin_id = found
    else:
        text = str(pin).strip()
        if not text.lstrip("-").isdigit() or text != str(pin):
            raise PinlakeError("invalid", f"pin {pin!r} is not a snapshot id")
        pin_id = int(text)
    upto = F.col("snapshot_id") <= pin_id
    r = commits.agg(
        F.max(F.when(F.col("snapshot_id") == pin_id, F.col("committed_at"))).alias("t_at"),
        F.count_if(F.col("snapshot_id") == pin_id).alias("hits"),
        F.max(F.when(upto & F.col("operation").isin(*RESETS), F.col("snapshot_id"))).alias("base"),
        F.min("snapshot_id").alias("first"),
        F.count_if(upto).alias("upto"),
    ).collect()[0]
    if not r["hits"]:
        raise PinlakeError("not_found", f"snapshot {pin} is not recorded for {table!r}")
    lo = r["base"] if r["base"] is not None else r["first"]
    return {"table": table, "snapshot_id": pin_id, "committed_at": r["t_at"],
            "lo": lo, "hi": pin_id, "n": r["upto"]}


def resolved_pins(snapshots: DataFrame) -> DataFrame:
    """What ``resolve_pin`` finds, for every recorded snapshot at once, and whether it is its table's latest."""
    whole = Window.partitionBy("table_name")
    # The frame of an ordered window ends with the current id, all commits under it included.
    upto = whole.orderBy("snapshot_id")
    reset = F.when(F.col("operation").isin(*RESETS), F.col("snapshot_id"))
    found = snapshots.select(
        "table_name", "snapshot_id", "committed_at",
        F.coalesce(F.max(reset).over(upto), F.min("snapshot_id").over(upto)).alias("lo"),
        F.count("*").over(upto).alias("n"),
        (F.col("snapshot_id") == F.max("snapshot_id").over(whole)).alias("is_latest"))
    return found.groupBy("table_name", "snapshot_id", "lo", "n", "is_latest").agg(F.max("committed_at").alias("committed_at"))


def visible_commits(snapshots: DataFrame, table: str, pin: str | int | None,
                    resolved: dict | None = None) -> DataFrame:
    """(table_name, snapshot_id) of the commits visible at the pin."""
    p = resolved or resolve_pin(snapshots, table, pin)
    return snapshots.where((F.col("table_name") == table)
                           & F.col("snapshot_id").between(p["lo"], p["hi"])).select(
        "table_name", "snapshot_id")


def visible_rows(rows: DataFrame, commits: DataFrame, bounds: dict | None = None) -> DataFrame:
    """Rows of ``rows`` whose (table, snapshot) is in ``commits``.

    The id range of the commits is pushed to the scan as a literal filter, so
    Parquet row groups and partitions outside it are skipped; the semi join
    against the commit list (broadcast when its size allows) drops the ids
    inside the range that are not visible.
    """
    if bounds is None:
        b = commits.agg(F.min("snapshot_id").alias("lo"), F.max("snapshot_id").alias("hi"),
                        F.min("table_name").alias("table")).collect()[0]
        bounds = {"lo": b["lo"], "hi": b["hi"], "table": b["table"]}
    if bounds["lo"] is None:
        return rows.limit(0)
    narrowed = rows.where((F.col("table_name") == bounds["table"]) &
                          F.col("snapshot_id").between(bounds["lo"], bounds["hi"]))
    side = hinted(commits, bounds["n"]) if "n" in bounds else small_side(commits)
    return narrowed.join(side, ["table_name", "snapshot_id"], "left_semi")


def read_as_of(snapshots: DataFrame, rows: DataFrame, table: str,
               pin: str | int | None = None) -> DataFrame:
    """The table as of a pinned snapshot (latest when the pin is null or empty)."""
    p = resolve_pin(snapshots, table, pin)
    return visible_rows(rows, visible_commits(snapshots, table, pin, p), p)


def read_as_of_sql(table: str, pin_sql: str) -> str:
    """DuckDB statement for the visible rows of ``table`` at the snapshot ``pin_sql`` selects."""
    lit = table.replace("'", "''")
    return f"""WITH r AS (
  SELECT *, row_number() OVER (ORDER BY committed_at, snapshot_id) AS pos FROM table_snapshots WHERE table_name = '{lit}'),
p AS (SELECT * FROM r WHERE snapshot_id = ({pin_sql})),
b AS (SELECT coalesce(max(r.pos), 1) AS base_pos FROM r, p WHERE r.pos <= p.pos AND r.operation IN ('create', 'overwrite')),
v AS (SELECT r.snapshot_id FROM r, p, b WHERE r.pos BETWEEN b.base_pos AND p.pos)
SELECT * FROM versioned_rows WHERE table_name = '{lit}' AND snapshot_id IN (SELECT snapshot_id FROM v)"""


def latest_pin_sql(table: str) -> str:
    lit = table.replace("'", "''")
    return (f"SELECT snapshot_id FROM table_snapshots WHERE table_name = '{lit}' "
            "ORDER BY committed_at DESC, snapshot_id DESC LIMIT 1")


def visible_at_latest(snapshots: DataFrame) -> DataFrame:
    """(table_name, snapshot_id) visible at every table's latest commit, all tables at once."""
    c = ranked_commits(snapshots)
    last = Window.partitionBy("table_name")
    c = c.withColumn("n", F.max("pos").over(last)).withColumn(
        "latest_base", F.max(F.when(F.col("pos") == F.col("n"), F.col("base_pos"))).over(last))
    return c.where(F.col("pos") >= F.col("latest_base")).select("table_name", "snapshot_id")


def distinct_accounts_approx(snapshots: DataFrame, rows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Visible rows and approximate distinct known accounts per table at its latest commit.

    HyperLogLog++ sketches are built per task and merged after the shuffle,
    so a hot account or table never gathers its rows in one place.
    """
    vis = visible_at_latest(snapshots)
    v = rows.select("table_name", "snapshot_id", "account_id").join(
        small_side(vis), ["table_name", "snapshot_id"], "left_semi")
    return v.groupBy("table_name").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct(F.when(F.col("account_id") != -1, F.col("account_id")), rsd)
        .alias("accounts"),
    ).join(vis.select("table_name").distinct(), "table_name", "right").select(
        "table_name", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("accounts", F.lit(0)).alias("accounts"))


DISTINCT_ACCOUNTS_SQL = f"""WITH {LATEST_VISIBLE_SQL}
SELECT t.table_name, count(v.table_name) AS rows,
  count(DISTINCT CASE WHEN v.account_id <> -1 THEN v.account_id END) AS accounts
FROM (SELECT DISTINCT table_name FROM vis) t
LEFT JOIN (SELECT r.* FROM versioned_rows r JOIN vis USING (table_name, snapshot_id)) v USING (table_name)
GROUP BY t.table_name"""


def table_growth(snapshots: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows written by each commit and rows visible right after it.

    Rows are counted per (table, snapshot) with a partial aggregate first;
    only those counts meet the commit history, where a running sum that
    restarts at every create or overwrite gives the visible size.
    """
    written = rows.groupBy("table_name", "snapshot_id").agg(F.count("*").alias("written"))
    c = ranked_commits(snapshots).join(written, ["table_name", "snapshot_id"], "left") \
        .withColumn("written", F.coalesce("written", F.lit(0)))
    seg = Window.partitionBy("table_name", "base_pos").orderBy("pos") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return c.select("table_name", "snapshot_id", "operation", "committed_at",
                    F.col("written").cast("long"),
                    F.sum("written").over(seg).cast("long").alias("visible"))


TABLE_GROWTH_SQL = """WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at, snapshot_id) AS pos FROM table_snapshots),
b AS (SELECT *, coalesce(max(CASE WHEN operation IN ('create', 'overwrite') THEN pos END)
        OVER (PARTITION BY table_name ORDER BY pos ROWS UNBOUNDED PRECEDING), 1) AS base_pos FROM r),
w AS (SELECT table_name, snapshot_id, count(*) AS written FROM versioned_rows GROUP BY ALL),
j AS (SELECT b.*, coalesce(w.written, 0) AS written FROM b LEFT JOIN w USING (table_name, snapshot_id))
SELECT table_name, snapshot_id, operation, committed_at, CAST(written AS BIGINT) AS written,
  CAST(sum(written) OVER (PARTITION BY table_name, base_pos ORDER BY pos ROWS UNBOUNDED PRECEDING) AS BIGINT) AS visible
FROM j"""


def orphan_snapshot_data(snapshots: DataFrame, rows: DataFrame) -> DataFrame:
    """Data under (table, snapshot id) pairs that no commit records."""
    per = rows.groupBy("table_name", "snapshot_id").agg(
        F.count("*").alias("rows"), F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"))
    recorded = snapshots.select("table_name", "snapshot_id")
    return per.join(recorded, ["table_name", "snapshot_id"], "left_anti")


ORPHAN_SNAPSHOT_DATA_SQL = """SELECT table_name, snapshot_id, count(*) AS rows, min(event_time) AS first_event_time,
  max(event_time) AS last_event_time
FROM versioned_rows v WHERE NOT EXISTS (
  SELECT 1 FROM table_snapshots s WHERE s.table_name = v.table_name AND s.snapshot_id = v.snapshot_id)
GROUP BY table_name, snapshot_id"""

DIFF_COLUMNS = ("record_id", "account_id", "region", "amount", "quantity", "status",
                "event_time", "note")


def snapshot_diff(snapshots: DataFrame, rows: DataFrame, table: str,
                  older: str | int, newer: str | int,
                  columns: tuple[str, ...] = DIFF_COLUMNS) -> DataFrame:
    """Rows added and removed between two snapshots, as multiset differences.

    Snapshots visible at both pins contribute the same rows to both sides and
    cancel, so only the commits that differ are scanned and compared.
    """
    a = visible_commits(snapshots, table, older)
    b = visible_commits(snapshots, table, newer)
    only_a = a.join(b, ["table_name", "snapshot_id"], "left_anti")
    only_b = b.join(a, ["table_name", "snapshot_id"], "left_anti")
    ra = visible_rows(rows, only_a).select(*columns)
    rb = visible_rows(rows, only_b).select(*columns)
    added = rb.exceptAll(ra).select(F.lit("added").alias("change"), *columns)
    removed = ra.exceptAll(rb).select(F.lit("removed").alias("change"), *columns)
    return added.unionByName(removed)


def pin_is_blank(pin) -> bool:
    return pin is None or (isinstance(pin, str) and pin == "")
