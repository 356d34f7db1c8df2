"""Where jobs put intermediate and scratch output.

Long iterative runs cut their lineage with reliable checkpoints, and the
jobs that save snapshots need a folder every executor can reach. Both live
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``,
read from the session. Only a local-mode session with no such setting (a
laptop or a unit test) gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up on first use.

    Raises on a cluster that names no checkpoint folder: a machine-local
    temporary folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and snapshots"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="followrank-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint folder for one job's output.

    The folder is not created here; writers create it. Each call returns a
    fresh path, so a result frame that is read lazily later is never
    overwritten by another call.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/followrank-work/{label}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a frame that reads it.

    This cuts the lineage, so a lost executor never recomputes further back
    than the checkpoint. The frame is persisted first: writing a reliable
    checkpoint runs a second job over the same lineage, which then reads the
    cached blocks instead of recomputing everything.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = kept.checkpoint(eager=True)
    kept.unpersist()
    return saved


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` saved in the shared checkpoint folder and read back, for steps that use it more than once."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
