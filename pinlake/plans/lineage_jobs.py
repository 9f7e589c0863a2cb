"""Jobs that map the run ledger to the lineage graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinlake.operators import lineage
from pinlake.session import work_dir
from pinlake.sources.tables import load


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "transform_runs")


def lineage_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.applications(_runs(spark, data_dir))


def lineage_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.jobs(_runs(spark, data_dir))


def lineage_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.transforms(_runs(spark, data_dir))


def lineage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.run_nodes(_runs(spark, data_dir))


def lineage_dataset_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.dataset_versions(_runs(spark, data_dir))


def lineage_chain_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.chain_edges(_runs(spark, data_dir))


def lineage_produced_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.produced_edges(_runs(spark, data_dir))


def lineage_consumed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.consumed_edges(_runs(spark, data_dir))


def lineage_graph_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild nodes and edges tables from the whole ledger; counts per type."""
    root = root or work_dir(spark, "lineage-graph")
    return lineage.build_graph(_runs(spark, data_dir), f"{root}/nodes", f"{root}/edges")


def lineage_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest every ledger run into a graph store, twice, and return the stored nodes.

    The second ingest appends nothing; the store's nodes are the same as
    after the first.
    """
    store = lineage.GraphStore(spark, root or work_dir(spark, "lineage-store"))
    runs = _runs(spark, data_dir)
    store.ingest(runs)
    store.ingest(runs)
    return store.nodes().select("node_id", "node_type", "name")


def lineage_run_chain(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Look up each run's application, transform and versions through a built graph."""
    root = root or work_dir(spark, "lineage-graph")
    runs = _runs(spark, data_dir)
    lineage.build_graph(runs, f"{root}/nodes", f"{root}/edges")
    return lineage.run_chain(spark.read.parquet(f"{root}/nodes"), spark.read.parquet(f"{root}/edges"))


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.audit(_runs(spark, data_dir), load(spark, data_dir, "table_snapshots"))


def source_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.source_documents(_runs(spark, data_dir))


def lineage_ingest_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the ledger into a graph store with a checkpoint; the store's nodes."""
    from pinlake.sources.tables import table_path
    from pinlake.streaming import lineage_stream
    root = root or work_dir(spark, "lineage-stream")
    return lineage_stream.ingest_stream(spark, table_path(data_dir, "transform_runs"),
                                        f"{root}/store", f"{root}/checkpoint")
