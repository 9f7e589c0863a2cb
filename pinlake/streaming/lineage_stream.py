"""Continuous lineage ingest: every ledger record that lands is mapped into the graph store.

Each micro-batch is ingested with :meth:`GraphStore.ingest`, which writes
nodes before edges and appends only rows not yet stored, so a replayed batch
or a repeated ledger record adds nothing. The checkpoint tracks which ledger
files were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinlake.operators.lineage import GraphStore
from pinlake.streaming.sources import read_landing


def ingest_stream(spark: SparkSession, ledger_path: str, store_root: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest all ledger files not yet seen, then stop; returns the store's nodes."""
    store = GraphStore(spark, store_root)

    def batch(df, _id):
        if not df.isEmpty():
            store.ingest(df)

    stream = read_landing(spark, ledger_path, max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return store.nodes().select("node_id", "node_type", "name")
