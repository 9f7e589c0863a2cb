"""Named Parquet tables in one folder, exposed to Spark SQL as views.

A data folder holds one ``<name>.parquet`` per table. ``load`` reads one
table lazily; ``register`` binds names to temporary views so that SQL and
the table-read operators can refer to tables by name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# The tables of a reproducible-transform service: raw scheduler event-log
# lines, the run ledger, the commit history of versioned tables, their rows,
# and raw manifest submissions.
SERVICE_TABLES = (
    "event_log_lines",
    "transform_runs",
    "table_snapshots",
    "versioned_rows",
    "transform_requests",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder; nothing is scanned until an action runs."""
    return spark.read.parquet(table_path(data_dir, name))


def register(
    spark: SparkSession, data_dir: str, names: Iterable[str] = SERVICE_TABLES
) -> None:
    """Create or replace a temporary view per table name."""
    for name in names:
        load(spark, data_dir, name).createOrReplaceTempView(name)
