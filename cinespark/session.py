"""Session helpers: shared scratch locations and lineage cutting.

Intermediate tables and checkpoints live below the folder that the cluster names
in ``spark.checkpoint.dir`` (a shared, fault-tolerant file system on a cluster).
Nothing here sets that folder; callers that own the session (tests, command-line
runs) set it when it is unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder). Only a
    local-mode session without one gets a fresh temporary folder; a cluster session
    without one is an error, since executors need a shared file system.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for checkpoints and scratch tables"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinespark-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one run of ``name``."""
    return f"{checkpoint_root(spark)}/cinespark/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint (survives executor loss) and return it.

    The input is cached while the checkpoint is written, so it is computed once
    instead of once for the action and again for the checkpoint files.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()

