"""Lineage graph of the run ledger.

Every run maps to a fixed chain of nodes and edges::

    SparkApplication -hasJob-> SparkJob -runs-> TransformRun -executesTransform-> Transform
                                                TransformRun -producedVersion-->  DatasetVersion
                                                TransformRun -consumedVersion-->  DatasetVersion

Node ids are ``spark:<Type>:<key>``. The mappers are projections of the
canonical ledger; the graph store is two Parquet tables, nodes and edges,
kept idempotent by appending only what is not yet stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinlake.errors import PinlakeError
from pinlake.functions.columns import app_key, present
from pinlake.operators.ledger import CANONICAL_RUNS_SQL, canonical_runs
from pinlake.session import cut_lineage

NODE_TYPES = ("SparkApplication", "SparkJob", "Transform", "TransformRun", "DatasetVersion")
EDGE_TYPES = ("hasJob", "runs", "executesTransform", "producedVersion", "consumedVersion")


def node_id(node_type: str, key: Column) -> Column:
    return F.concat(F.lit(f"spark:{node_type}:"), key)


def _latest(value: Column) -> Column:
    """The value from the run with the latest completion (nulls oldest, then greatest run id)."""
    return F.max_by(value, F.struct(F.col("completed_at"), F.col("run_id")))


def _runs(runs: DataFrame) -> DataFrame:
    return canonical_runs(runs)


def version_key(table: Column, version: Column) -> Column:
    return F.concat(table, F.lit("."), version)


def applications(runs: DataFrame) -> DataFrame:
    r = _runs(runs.select("run_id", "remote_url", "completed_at", "recorded_at"))
    g = r.groupBy(app_key("remote_url").alias("key")).agg(_latest(F.col("remote_url")).alias("u"))
    return g.select(
        node_id("SparkApplication", F.col("key")).alias("node_id"),
        F.lit("SparkApplication").alias("node_type"),
        F.col("u").alias("name"), F.col("u").alias("remote_url"),
        F.col("u").alias("external_tool_id"),
    )


LINEAGE_APPLICATIONS_SQL = f"""WITH {CANONICAL_RUNS_SQL},
k AS (SELECT *, CASE WHEN regexp_matches(remote_url, '^[A-Za-z][A-Za-z0-9+.\\-]*://')
        THEN regexp_extract(remote_url, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/;?#]*)', 1) ELSE remote_url END AS key FROM runs)
SELECT 'spark:SparkApplication:' || key AS node_id, 'SparkApplication' AS node_type,
  arg_max(remote_url, (completed_at, run_id)) AS name, arg_max(remote_url, (completed_at, run_id)) AS remote_url,
  arg_max(remote_url, (completed_at, run_id)) AS external_tool_id
FROM k GROUP BY key"""


def jobs(runs: DataFrame) -> DataFrame:
    r = _runs(runs.select("run_id", "kind", "recorded_at", "completed_at"))
    return r.select(
        node_id("SparkJob", F.col("run_id")).alias("node_id"),
        F.lit("SparkJob").alias("node_type"),
        F.concat(F.lit("job for run "), F.col("run_id")).alias("name"),
        "kind", F.col("run_id").alias("external_tool_id"),
    )


def transforms(runs: DataFrame) -> DataFrame:
    r = _runs(runs.select("run_id", "transform", "kind", "completed_at", "recorded_at"))
    g = r.groupBy("transform").agg(_latest(F.coalesce("kind", F.lit("sql"))).alias("kind"))
    return g.select(
        node_id("Transform", F.col("transform")).alias("node_id"),
        F.lit("Transform").alias("node_type"),
        F.col("transform").alias("name"), "kind",
        F.col("transform").alias("external_tool_id"),
    )


LINEAGE_TRANSFORMS_SQL = f"""WITH {CANONICAL_RUNS_SQL}
SELECT 'spark:Transform:' || transform AS node_id, 'Transform' AS node_type, transform AS name,
  arg_max(coalesce(kind, 'sql'), (completed_at, run_id)) AS kind, transform AS external_tool_id
FROM runs GROUP BY transform"""


def run_nodes(runs: DataFrame) -> DataFrame:
    r = _runs(runs)
    return r.select(
        node_id("TransformRun", F.col("run_id")).alias("node_id"),
        F.lit("TransformRun").alias("node_type"),
        F.concat(F.lit("run "), F.col("run_id")).alias("name"),
        "status", "error", "row_count", "submitted_at", "completed_at", "rerun_of",
        F.col("run_id").alias("external_tool_id"),
    )


def produced_versions(r: DataFrame) -> DataFrame:
    """(run, table, version) each canonical run committed; failed runs have none."""
    return r.where(present("output_table") & present("output_snapshot_id")).select(
        "run_id", F.col("output_table").alias("table_name"),
        F.col("output_snapshot_id").alias("version"))


def consumed_versions(r: DataFrame) -> DataFrame:
    """Distinct (run, table, version) for every pinned input of each canonical run."""
    return (
        r.select("run_id", F.explode("inputs").alias("i"))
        .select("run_id", F.col("i.table").alias("table_name"),
                F.col("i.as_of_version").alias("version"))
        .where(present("version") & F.col("table_name").isNotNull())
        .distinct()
    )


def dataset_versions(runs: DataFrame) -> DataFrame:
    r = _runs(runs.select("run_id", "inputs", "output_table", "output_snapshot_id",
                          "recorded_at", "completed_at"))
    v = produced_versions(r).select("table_name", "version").unionByName(
        consumed_versions(r).select("table_name", "version")).distinct()
    key = version_key(F.col("table_name"), F.col("version"))
    return v.select(
        node_id("DatasetVersion", key).alias("node_id"),
        F.lit("DatasetVersion").alias("node_type"),
        F.concat(F.col("table_name"), F.lit("@"), F.col("version")).alias("name"),
        "table_name", F.col("version").alias("snapshot_id"), key.alias("external_tool_id"),
    )


LINEAGE_DATASET_VERSIONS_SQL = f"""WITH {CANONICAL_RUNS_SQL},
v AS (SELECT output_table AS t, output_snapshot_id AS v FROM runs
      WHERE output_table <> '' AND output_snapshot_id <> ''
      UNION
      SELECT i."table", i.as_of_version FROM (SELECT unnest(inputs) AS i FROM runs)
      WHERE i.as_of_version <> '' AND i."table" IS NOT NULL)
SELECT 'spark:DatasetVersion:' || t || '.' || v AS node_id, 'DatasetVersion' AS node_type,
  t || '@' || v AS name, t AS table_name, v AS snapshot_id, t || '.' || v AS external_tool_id FROM v"""


def chain_edges(runs: DataFrame) -> DataFrame:
    r = _runs(runs.select("run_id", "transform", "remote_url", "recorded_at", "completed_at"))
    job = node_id("SparkJob", F.col("run_id"))
    run = node_id("TransformRun", F.col("run_id"))
    three = F.array(
        F.struct(node_id("SparkApplication", app_key("remote_url")).alias("source"),
                 job.alias("target"), F.lit("hasJob").alias("relationship")),
        F.struct(job.alias("source"), run.alias("target"), F.lit("runs").alias("relationship")),
        F.struct(run.alias("source"), node_id("Transform", F.col("transform")).alias("target"),
                 F.lit("executesTransform").alias("relationship")),
    )
    return r.select(F.inline(three))


LINEAGE_CHAIN_EDGES_SQL = f"""WITH {CANONICAL_RUNS_SQL},
k AS (SELECT *, CASE WHEN regexp_matches(remote_url, '^[A-Za-z][A-Za-z0-9+.\\-]*://')
        THEN regexp_extract(remote_url, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/;?#]*)', 1) ELSE remote_url END AS key FROM runs)
SELECT 'spark:SparkApplication:' || key AS source, 'spark:SparkJob:' || run_id AS target, 'hasJob' AS relationship FROM k
UNION ALL SELECT 'spark:SparkJob:' || run_id, 'spark:TransformRun:' || run_id, 'runs' FROM k
UNION ALL SELECT 'spark:TransformRun:' || run_id, 'spark:Transform:' || transform, 'executesTransform' FROM k"""


def produced_edges(runs: DataFrame) -> DataFrame:
    r = _runs(runs.select("run_id", "output_table", "output_snapshot_id", "recorded_at",
                          "completed_at"))
    p = produced_versions(r)
    return p.select(
        node_id("TransformRun", F.col("run_id")).alias("source"),
        node_id("DatasetVersion", version_key(F.col("table_name"), F.col("version"))).alias("target"),
        F.lit("producedVersion").alias("relationship"),
    )


LINEAGE_PRODUCED_EDGES_SQL = f"""WITH {CANONICAL_RUNS_SQL}
SELECT 'spark:TransformRun:' || run_id AS source,
  'spark:DatasetVersion:' || output_table || '.' || output_snapshot_id AS target, 'producedVersion' AS relationship
FROM runs WHERE output_table <> '' AND output_snapshot_id <> ''"""


def consumed_edges(runs: DataFrame) -> DataFrame:
    r = _runs(runs.select("run_id", "inputs", "recorded_at", "completed_at"))
    c = consumed_versions(r)
    return c.select(
        node_id("TransformRun", F.col("run_id")).alias("source"),
        node_id("DatasetVersion", version_key(F.col("table_name"), F.col("version"))).alias("target"),
        F.lit("consumedVersion").alias("relationship"),
    )


LINEAGE_CONSUMED_EDGES_SQL = f"""WITH {CANONICAL_RUNS_SQL}
SELECT DISTINCT 'spark:TransformRun:' || run_id AS source,
  'spark:DatasetVersion:' || i."table" || '.' || i.as_of_version AS target, 'consumedVersion' AS relationship
FROM (SELECT run_id, unnest(inputs) AS i FROM runs) WHERE i.as_of_version <> '' AND i."table" IS NOT NULL"""


def all_edges(runs: DataFrame) -> DataFrame:
    return chain_edges(runs).unionByName(produced_edges(runs)).unionByName(
        consumed_edges(runs)).distinct()


def graph_nodes(runs: DataFrame) -> DataFrame:
    """Every node of the graph as (node_id, node_type, name, properties, rank_at, rank_run).

    ``properties`` is JSON text of the node's remaining fields; ``rank_at`` and
    ``rank_run`` identify the run that emitted the row, so that the latest
    completed run wins when one id is emitted with different properties.
    """
    r = _runs(runs)
    rank = [F.col("completed_at").alias("rank_at"), F.col("run_id").alias("rank_run")]

    def props(*pairs):
        entries = []
        for k, v in pairs:
            entries += [F.lit(k), v.cast("string")]
        return F.to_json(F.create_map(*entries))

    key = app_key("remote_url")
    apps = r.select(node_id("SparkApplication", key).alias("node_id"),
                    F.lit("SparkApplication").alias("node_type"),
                    F.col("remote_url").alias("name"),
                    props(("remoteUrl", F.col("remote_url")),
                          ("externalToolId", F.col("remote_url"))).alias("properties"), *rank)
    job = r.select(node_id("SparkJob", F.col("run_id")).alias("node_id"),
                   F.lit("SparkJob").alias("node_type"),
                   F.concat(F.lit("job for run "), F.col("run_id")).alias("name"),
                   props(("kind", F.col("kind")), ("externalToolId", F.col("run_id"))
                         ).alias("properties"), *rank)
    trans = r.select(node_id("Transform", F.col("transform")).alias("node_id"),
                     F.lit("Transform").alias("node_type"), F.col("transform").alias("name"),
                     props(("kind", F.coalesce("kind", F.lit("sql"))),
                           ("externalToolId", F.col("transform"))).alias("properties"), *rank)
    run = r.select(node_id("TransformRun", F.col("run_id")).alias("node_id"),
                   F.lit("TransformRun").alias("node_type"),
                   F.concat(F.lit("run "), F.col("run_id")).alias("name"),
                   props(("status", F.col("status")), ("error", F.col("error")),
                         ("rowCount", F.col("row_count")),
                         ("submittedAt", F.col("submitted_at")),
                         ("completedAt", F.col("completed_at")),
                         ("rerunOf", F.col("rerun_of")),
                         ("externalToolId", F.col("run_id"))).alias("properties"), *rank)
    vers = produced_versions(r).unionByName(consumed_versions(r)).join(
        r.select("run_id", "completed_at"), "run_id")
    vkey = version_key(F.col("table_name"), F.col("version"))
    ver = vers.select(node_id("DatasetVersion", vkey).alias("node_id"),
                      F.lit("DatasetVersion").alias("node_type"),
                      F.concat(F.col("table_name"), F.lit("@"), F.col("version")).alias("name"),
                      props(("table", F.col("table_name")), ("snapshotId", F.col("version")),
                            ("externalToolId", vkey)).alias("properties"), *rank)
    return apps.unionByName(job).unionByName(trans).unionByName(run).unionByName(ver)


def latest_nodes(node_rows: DataFrame) -> DataFrame:
    """One row per node id: the properties emitted by the latest completed run."""
    pick = F.max_by(F.struct("node_type", "name", "properties"),
                    F.struct("rank_at", "rank_run"))
    return node_rows.groupBy("node_id").agg(pick.alias("n")).select("node_id", "n.*")


def graph_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct node ids per node type and distinct edges per relationship."""
    n = nodes.groupBy("node_type").agg(F.count_distinct("node_id").alias("n")).select(
        F.lit("node").alias("element"), F.col("node_type").alias("type"), "n")
    e = edges.distinct().groupBy("relationship").agg(F.count("*").alias("n")).select(
        F.lit("edge").alias("element"), F.col("relationship").alias("type"), "n")
    return n.unionByName(e)


def build_graph(runs: DataFrame, nodes_path: str, edges_path: str) -> DataFrame:
    """Rebuild the whole graph from the ledger: nodes table first, then edges.

    Both are full overwrites of deterministic content, so rebuilding from the
    same ledger leaves both tables as they were. Returns counts per type read
    back from the written tables.
    """
    spark = runs.sparkSession
    latest_nodes(graph_nodes(runs)).write.mode("overwrite").parquet(nodes_path)
    all_edges(runs).write.mode("overwrite").parquet(edges_path)
    return graph_counts(spark.read.parquet(nodes_path), spark.read.parquet(edges_path))


class GraphStore:
    """Nodes and edges as two append-only Parquet tables in one folder.

    Node rows carry the completion time and id of the run that emitted them;
    reading keeps the latest row per node id. Appends add only rows not
    already stored, so ingesting the same runs again, or replaying a batch
    after a failure, leaves both tables unchanged.
    """

    def __init__(self, spark, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.nodes_path = f"{self.root}/nodes"
        self.edges_path = f"{self.root}/edges"

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except Exception as exc:
            # A table not written yet reads as empty.
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    NODE_SCHEMA = ("node_id string, node_type string, name string, properties string, "
                   "rank_at timestamp, rank_run string")
    EDGE_SCHEMA = "source string, target string, relationship string"

    def node_rows(self) -> DataFrame:
        return self._read(self.nodes_path, self.NODE_SCHEMA)

    def nodes(self) -> DataFrame:
        return latest_nodes(self.node_rows())

    def edges(self) -> DataFrame:
        return self._read(self.edges_path, self.EDGE_SCHEMA)

    def ingest(self, runs: DataFrame) -> dict[str, int]:
        """Upsert the graph of ``runs``: nodes first, then only edges not yet present.

        Raises on an empty batch. Returns the node and edge rows appended.
        """
        if runs.isEmpty():
            raise PinlakeError("invalid", "nothing to ingest: the batch of runs is empty")
        cols = ["node_id", "node_type", "name", "properties", "rank_at", "rank_run"]
        # New rows are materialised in the checkpoint folder before the
        # append, so the anti-join is never re-evaluated against a table it
        # has already written to.
        new_nodes = cut_lineage(
            self._new_rows(graph_nodes(runs).select(*cols).distinct(), self.node_rows(), cols))
        n_nodes = new_nodes.count()
        if n_nodes:
            new_nodes.write.mode("append").parquet(self.nodes_path)
        ecols = ["source", "target", "relationship"]
        new_edges = cut_lineage(self._new_rows(all_edges(runs), self.edges(), ecols))
        n_edges = new_edges.count()
        if n_edges:
            new_edges.write.mode("append").parquet(self.edges_path)
        return {"nodes": n_nodes, "edges": n_edges}

    @staticmethod
    def _new_rows(candidates: DataFrame, stored: DataFrame, cols: list[str]) -> DataFrame:
        s = stored.select(*[F.col(c).alias(f"s_{c}") for c in cols])
        cond = None
        for c in cols:
            e = F.col(c).eqNullSafe(F.col(f"s_{c}"))
            cond = e if cond is None else cond & e
        return candidates.join(s, cond, "left_anti")


def run_chain(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each run node: its application, transform, produced and consumed versions.

    Read through the graph: the run's outgoing edges give the transform and
    versions, and hasJob joined to runs gives the application.
    """
    runs = nodes.where(F.col("node_type") == "TransformRun").select(
        F.col("node_id").alias("run_node"))
    out = edges.where(F.col("relationship").isin(
        "executesTransform", "producedVersion", "consumedVersion"))
    per_run = out.groupBy(F.col("source").alias("run_node")).agg(
        F.max(F.when(F.col("relationship") == "executesTransform", F.col("target"))).alias("transform_id"),
        F.max(F.when(F.col("relationship") == "producedVersion", F.col("target"))).alias("produced_version_id"),
        F.array_sort(F.collect_set(F.when(F.col("relationship") == "consumedVersion",
                                          F.col("target")))).alias("consumed_version_ids"),
    )
    has_job = edges.where(F.col("relationship") == "hasJob").select(
        F.col("source").alias("application_id"), F.col("target").alias("job"))
    job_run = edges.where(F.col("relationship") == "runs").select(
        F.col("source").alias("job"), F.col("target").alias("run_node"))
    app = has_job.join(job_run, "job").groupBy("run_node").agg(
        F.max("application_id").alias("application_id"))
    return runs.join(app, "run_node", "left").join(per_run, "run_node", "left").select(
        F.expr("substring(run_node, length('spark:TransformRun:') + 1)").alias("run_id"),
        "application_id", "transform_id", "produced_version_id",
        F.coalesce("consumed_version_ids", F.array().cast("array<string>")).alias("consumed_version_ids"),
    )


LINEAGE_RUN_CHAIN_SQL = f"""WITH {CANONICAL_RUNS_SQL},
c AS (SELECT run_id, list_sort(list_distinct(list('spark:DatasetVersion:' || i."table" || '.' || i.as_of_version))) AS ids
      FROM (SELECT run_id, unnest(inputs) AS i FROM runs) WHERE i.as_of_version <> '' AND i."table" IS NOT NULL GROUP BY run_id)
SELECT r.run_id,
  'spark:SparkApplication:' || CASE WHEN regexp_matches(remote_url, '^[A-Za-z][A-Za-z0-9+.\\-]*://')
        THEN regexp_extract(remote_url, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/;?#]*)', 1) ELSE remote_url END AS application_id,
  'spark:Transform:' || transform AS transform_id,
  CASE WHEN output_table <> '' AND output_snapshot_id <> '' THEN 'spark:DatasetVersion:' || output_table || '.' || output_snapshot_id END AS produced_version_id,
  coalesce(c.ids, []) AS consumed_version_ids
FROM runs r LEFT JOIN c USING (run_id)"""


def audit(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Lineage gaps of every run: unpinned inputs, unknown pins, unknown rerun sources,
    succeeded runs without a recorded output snapshot."""
    r = _runs(runs.select("run_id", "status", "inputs", "rerun_of", "output_table",
                          "output_snapshot_id", "recorded_at", "completed_at"))
    recorded = snapshots.select(F.col("table_name").alias("t"),
                                F.col("snapshot_id").cast("string").alias("v"),
                                F.lit(True).alias("rec"))
    ins = r.select("run_id", F.explode("inputs").alias("i")).select(
        "run_id", F.col("i.table").alias("table_name"), F.col("i.as_of_version").alias("pin"))
    unpinned = ins.where(~present("pin")).select(
        "run_id", F.lit("unpinned_input").alias("finding"), F.col("table_name").alias("subject"))
    pinned = ins.where(present("pin"))
    unknown_pin = pinned.join(
        recorded, (pinned.table_name.eqNullSafe(recorded.t)) & (pinned.pin == recorded.v), "left_anti"
    ).select("run_id", F.lit("unknown_pin").alias("finding"),
             F.concat_ws("@", F.col("table_name"), F.col("pin")).alias("subject"))
    ids = r.select(F.col("run_id").alias("k"))
    unknown_src = r.where(F.col("rerun_of").isNotNull()).join(
        ids, F.col("rerun_of") == F.col("k"), "left_anti"
    ).select("run_id", F.lit("unknown_rerun_source").alias("finding"),
             F.col("rerun_of").alias("subject"))
    ok = r.where(F.col("status") == "succeeded")
    missing = ok.join(
        recorded, (ok.output_table.eqNullSafe(recorded.t)) & (ok.output_snapshot_id == recorded.v),
        "left_anti",
    ).select("run_id", F.lit("missing_output_snapshot").alias("finding"),
             F.col("output_table").alias("subject"))
    return unpinned.unionByName(unknown_pin).unionByName(unknown_src).unionByName(missing).distinct()


LINEAGE_AUDIT_SQL = f"""WITH {CANONICAL_RUNS_SQL},
i AS (SELECT run_id, u."table" AS t, u.as_of_version AS pin FROM (SELECT run_id, unnest(inputs) AS u FROM runs))
SELECT DISTINCT * FROM (
  SELECT run_id, 'unpinned_input' AS finding, t AS subject FROM i WHERE pin IS NULL OR pin = ''
  UNION ALL
  SELECT run_id, 'unknown_pin', concat_ws('@', t, pin) FROM i WHERE pin <> '' AND NOT EXISTS (
    SELECT 1 FROM table_snapshots s WHERE s.table_name = i.t AND CAST(s.snapshot_id AS VARCHAR) = i.pin)
  UNION ALL
  SELECT run_id, 'unknown_rerun_source', rerun_of FROM runs
  WHERE rerun_of IS NOT NULL AND rerun_of NOT IN (SELECT run_id FROM runs)
  UNION ALL
  SELECT run_id, 'missing_output_snapshot', output_table FROM runs r WHERE status = 'succeeded' AND NOT EXISTS (
    SELECT 1 FROM table_snapshots s WHERE s.table_name = r.output_table AND CAST(s.snapshot_id AS VARCHAR) = r.output_snapshot_id))"""


def source_documents(runs: DataFrame) -> DataFrame:
    """Runs and applications as searchable documents (id, type, title, text)."""
    r = _runs(runs.select("run_id", "transform", "remote_url", "completed_at", "recorded_at"))
    run_docs = r.select(
        node_id("TransformRun", F.col("run_id")).alias("doc_id"),
        F.lit("TransformRun").alias("doc_type"),
        F.col("transform").alias("title"), F.col("transform").alias("text"))
    app_docs = applications(runs).select(
        F.col("node_id").alias("doc_id"), F.lit("SparkApplication").alias("doc_type"),
        F.col("name").alias("title"), F.col("name").alias("text"))
    return run_docs.unionByName(app_docs)


SOURCE_DOCUMENTS_SQL = f"""WITH {CANONICAL_RUNS_SQL},
k AS (SELECT *, CASE WHEN regexp_matches(remote_url, '^[A-Za-z][A-Za-z0-9+.\\-]*://')
        THEN regexp_extract(remote_url, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/;?#]*)', 1) ELSE remote_url END AS key FROM runs)
SELECT 'spark:TransformRun:' || run_id AS doc_id, 'TransformRun' AS doc_type, transform AS title, transform AS text FROM runs
UNION ALL
SELECT 'spark:SparkApplication:' || key, 'SparkApplication',
  arg_max(remote_url, (completed_at, run_id)), arg_max(remote_url, (completed_at, run_id)) FROM k GROUP BY key"""
