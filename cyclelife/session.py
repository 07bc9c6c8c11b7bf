"""Where jobs keep intermediate and output tables.

Lineage is cut with reliable checkpoints or written tables in the shared folder that the cluster
names in ``spark.checkpoint.dir``. Only a local-mode session without that setting gets a fresh
temporary folder, because there the local disk is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables, set up once per session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage before running this job"
            )
        root = tempfile.mkdtemp(prefix="cyclelife-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder name under the shared root that no earlier run has used."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    A lost executor then re-reads the checkpoint instead of recomputing the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
