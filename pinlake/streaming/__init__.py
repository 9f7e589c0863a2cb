"""Structured Streaming jobs: incremental event-log ingest, task throughput windows,
and continuous lineage ingest from the run ledger."""
