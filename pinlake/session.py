"""Session helpers: where durable intermediate state goes.

Jobs that cut lineage or write working tables use the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session with no
such setting (a test or a laptop) gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from pinlake.errors import PinlakeError


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise PinlakeError(
            "invalid", "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    root = tempfile.mkdtemp(prefix="pinlake-ckpt-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/pinlake/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` into the checkpoint folder so later plans start from it.

    Used by iterative jobs (graph walks, pointer jumping) whose plans would
    otherwise grow with every round. Reliable checkpoints survive the loss of
    an executor; local checkpoints would not.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
