"""Bounded reads of the service's tables, with the parameters a scheduled run uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinlake.operators import reads
from pinlake.sources.tables import register


def _scan(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    register(spark, data_dir)
    return reads.table_scan(spark, table)


def table_scan(spark: SparkSession, data_dir: str, table: str = "transform_runs") -> DataFrame:
    return _scan(spark, data_dir, table)


def table_project(spark: SparkSession, data_dir: str, table: str = "transform_runs",
                  columns: tuple[str, ...] = ("status", "run_id", "transform")) -> DataFrame:
    return reads.project(_scan(spark, data_dir, table), list(columns))


def table_filter(spark: SparkSession, data_dir: str, table: str = "versioned_rows",
                 columns: tuple[str, ...] = ("table_name", "record_id", "amount"),
                 where: str = "amount > 100 AND status = 'open'") -> DataFrame:
    register(spark, data_dir)
    return reads.query_table(spark, table, list(columns), where)


TABLE_FILTER_SQL = ("SELECT table_name, record_id, amount FROM versioned_rows "
                    "WHERE amount > 100 AND status = 'open'")


def table_top_k(spark: SparkSession, data_dir: str, table: str = "transform_runs",
                columns: tuple[str, ...] = ("run_id", "transform", "row_count"),
                order_by: tuple[str, ...] = ("-row_count", "run_id"), k: int = 100) -> DataFrame:
    ranked = reads.top_k(_scan(spark, data_dir, table), list(order_by), k)
    return ranked.select("rank", *columns)


TABLE_TOP_K_SQL = """SELECT CAST(row_number() OVER (ORDER BY row_count DESC NULLS LAST, run_id NULLS FIRST) AS INT) AS rank,
  run_id, transform, row_count FROM transform_runs ORDER BY row_count DESC NULLS LAST, run_id NULLS FIRST LIMIT 100"""


def query_table(spark: SparkSession, data_dir: str, table: str = "orders",
                columns: tuple[str, ...] = ("o_orderkey", "o_custkey", "o_totalprice"),
                where: str = "o_orderpriority = '1-URGENT'",
                order_by: tuple[str, ...] = ("-o_totalprice", "o_orderkey"), limit: int = 100) -> DataFrame:
    """The urgent orders of highest price, and whether there are more."""
    register(spark, data_dir, [table])
    return reads.query_table(spark, table, list(columns), where, list(order_by), limit)


QUERY_TABLE_SQL = """SELECT CAST(row_number() OVER w AS INT) AS rank, o_orderkey, o_custkey, o_totalprice,
  count(*) OVER () > 100 AS truncated
FROM orders WHERE o_orderpriority = '1-URGENT'
WINDOW w AS (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey NULLS FIRST) ORDER BY rank LIMIT 100"""


def bounded_result(spark: SparkSession, data_dir: str,
                   table_name: str = "datalake.core.events_raw", limit: int = 1000) -> DataFrame:
    snaps = _scan(spark, data_dir, "table_snapshots").where(F.col("table_name") == table_name)
    return reads.bounded_result(snaps, limit)


def count_rows(spark: SparkSession, data_dir: str, table: str = "transform_runs",
               where: str = "status = 'failed'") -> DataFrame:
    return reads.count_rows(_scan(spark, data_dir, table), where)


COUNT_ROWS_SQL = "SELECT count(*) AS n FROM transform_runs WHERE status = 'failed'"


def summarize_table(spark: SparkSession, data_dir: str, table: str = "versioned_rows",
                    columns: tuple[str, ...] = ("amount", "quantity")) -> DataFrame:
    return reads.summarize(_scan(spark, data_dir, table), list(columns))


def column_profile(spark: SparkSession, data_dir: str, table: str = "versioned_rows") -> DataFrame:
    return reads.column_profile(_scan(spark, data_dir, table))


SQL_QUERY_STATEMENT = ("SELECT transform, count(*) AS runs, count(DISTINCT run_id) AS distinct_runs, "
                       "max(submitted_at) AS last_submitted FROM transform_runs GROUP BY transform")


def sql_query(spark: SparkSession, data_dir: str, statement: str = SQL_QUERY_STATEMENT,
              row_limit: int = 1000) -> DataFrame:
    register(spark, data_dir)
    return reads.sql_query(spark, statement, row_limit)
