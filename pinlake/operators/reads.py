"""Bounded reads of registered tables: scan, project, filter, top-k, count, summary, profile, SQL.

Every function returns a lazy DataFrame; the caller decides the action.
Conditions are SQL text evaluated by Spark, so filters and projections reach
the Parquet scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pinlake.errors import PinlakeError

DEFAULT_STATISTICS = ("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    """A registered table or view by name; an unknown name raises."""
    try:
        return spark.table(table)
    except AnalysisException as exc:
        raise PinlakeError("not_found", f"no table or view named {table!r}") from exc


def project(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep ``columns`` in the given order; none or empty keeps all."""
    if not columns:
        return df
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise PinlakeError("invalid", f"unknown columns {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def filter_rows(df: DataFrame, where: str | None = None) -> DataFrame:
    """Rows whose SQL condition is true; null counts as false; empty keeps all."""
    if where is None or not where.strip():
        return df
    return df.where(F.expr(where))


def _order_columns(order_by: list[str]):
    cols = []
    for name in order_by:
        if name.startswith("-"):
            cols.append(F.col(f"`{name[1:]}`").desc_nulls_last())
        else:
            cols.append(F.col(f"`{name}`").asc_nulls_first())
    return cols


def top_k(df: DataFrame, order_by: list[str], k: int) -> DataFrame:
    """First ``k`` rows under ``order_by`` (``-name`` descending), with their rank.

    The ordered limit becomes a TakeOrderedAndProject: every task keeps its
    own best ``k`` rows and only those are merged, so nothing is fully sorted.
    """
    if k < 0:
        raise PinlakeError("invalid", "k must not be negative")
    order = _order_columns(order_by)
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def query_table(spark: SparkSession, table: str, columns: list[str] | None = None, where: str | None = None,
                order_by: list[str] | None = None, limit: int | None = None) -> DataFrame:
    """Read a table in one call: a condition, an order, a limit and the columns to keep.

    The condition and the order may use columns that are not kept. With a
    ``limit`` the rows also carry ``rank``, their position in the order, and
    ``truncated``, whether more rows qualified: one row more than asked for is
    selected, and only those few rows are numbered. An unknown table or column
    raises.
    """
    df = filter_rows(table_scan(spark, table), where)
    missing = [c for c in (c.removeprefix("-") for c in order_by or []) if c not in df.columns]
    if missing:
        raise PinlakeError("invalid", f"unknown columns {missing}")
    if limit is None:
        return project(df.orderBy(*_order_columns(order_by)) if order_by else df, columns)
    kept = project(df, columns).columns
    head = top_k(df, order_by, limit + 1) if order_by else df.limit(limit + 1).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())))
    more = F.max("rank").over(Window.partitionBy()) > limit
    return head.withColumn("truncated", more).where(F.col("rank") <= limit).select(
        "rank", *[F.col(f"`{c}`") for c in kept], "truncated")


def bounded_result(df: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows and ``truncated``: whether more rows exist.

    One extra row is read to decide the flag; a result of exactly ``limit``
    rows is not truncated.
    """
    if limit < 0:
        raise PinlakeError("invalid", "limit must not be negative")
    probe = df.limit(limit + 1).withColumn("_pos", F.monotonically_increasing_id())
    w = Window.orderBy("_pos")
    probe = probe.withColumn("_n", F.row_number().over(w)).withColumn(
        "truncated", F.max("_n").over(Window.partitionBy()) > limit)
    return probe.where(F.col("_n") <= limit).drop("_pos", "_n")


def count_rows(df: DataFrame, where: str | None = None) -> DataFrame:
    return filter_rows(df, where).agg(F.count(F.lit(1)).alias("n"))


def summarize(df: DataFrame, columns: list[str] | None = None,
              statistics: tuple[str, ...] = DEFAULT_STATISTICS,
              accuracy: int = 10_000) -> DataFrame:
    """One row per statistic over numeric columns, values as doubles.

    All statistics of all columns come from one aggregate over the data;
    percentiles are approximate with rank error at most n/accuracy.
    """
    numeric = ("int", "bigint", "smallint", "tinyint", "double", "float", "decimal")
    if not columns:
        columns = [f.name for f in df.schema.fields
                   if f.dataType.simpleString().split("(")[0] in numeric]
    pct = [s for s in statistics if s.endswith("%")]
    aggs = []
    for c in columns:
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.count(x).cast("double").alias(f"{c}|count"), F.avg(x).alias(f"{c}|mean"),
                 F.stddev_samp(x).alias(f"{c}|stddev"), F.min(x).alias(f"{c}|min"),
                 F.max(x).alias(f"{c}|max")]
        if pct:
            qs = [float(p[:-1]) / 100 for p in pct]
            aggs.append(F.percentile_approx(x, qs, accuracy).alias(f"{c}|pct"))
    wide = df.agg(*aggs)

    def value(statistic: str, column: str) -> Column:
        if statistic in pct:
            return F.col(f"`{column}|pct`")[pct.index(statistic)]
        if statistic not in ("count", "mean", "stddev", "min", "max"):
            raise PinlakeError("invalid", f"unknown statistic {statistic!r}")
        return F.col(f"`{column}|{statistic}`")

    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("statistic"), *[value(s, c).alias(c) for c in columns]) for s in statistics])))


def column_profile(df: DataFrame) -> DataFrame:
    """Position, name, type, nullability and measured row and null counts per column.

    One aggregate computes every column's null count in a single scan; the
    schema labels come from the DataFrame's schema.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"__n{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.lit(f.nullable).alias("nullable"),
                        F.col("__rows").alias("rows"), F.col(f"__n{i}").alias("nulls"))
               for i, f in enumerate(fields)]
    return wide.select(F.inline(F.array(*entries))).select(
        F.col("position").cast("int"), "column_name", "data_type", "nullable",
        F.col("rows").cast("long"), F.col("nulls").cast("long"))


_STATEMENT_SPLIT = re.compile(r";\s*\S")


def sql_query(spark: SparkSession, statement: str, row_limit: int = 1000) -> DataFrame:
    """One SQL statement's result, at most ``row_limit`` rows.

    A statement list is refused; a trailing semicolon is allowed. Spark's
    own parser decides what the statement is.
    """
    text = statement.strip().rstrip(";").strip()
    if not text:
        raise PinlakeError("invalid", "empty statement")
    try:
        plan = spark.sql(text)
    except Exception as exc:
        if _STATEMENT_SPLIT.search(text):
            raise PinlakeError("invalid", "only one statement is accepted") from exc
        raise PinlakeError("job_failed", str(exc)) from exc
    return plan.limit(row_limit)
