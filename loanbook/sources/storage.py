"""Where jobs keep what they write: the shared checkpoint folder.

On a cluster the folder named by ``spark.checkpoint.dir`` is shared by every
executor, so checkpoints, run snapshots and the findings store live beneath
it.  A job never invents a machine-local folder on a cluster; when nothing is
configured there it stops with a message saying what to set.  A local-mode
session runs every executor thread on one machine, so there a fresh temporary
folder is shared by all of them and is taken when nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder configured for this session.

    ``spark.checkpoint.dir`` when set, else the context's checkpoint folder,
    else (local mode only) a fresh temporary folder, which becomes the
    context's checkpoint folder.  The warehouse directory is not used: its
    default is a folder in the driver's working directory, which executors on
    other machines cannot see.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanbook-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared folder configured: set spark.checkpoint.dir to a folder every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder; returns it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")
    return sc.getCheckpointDir()


def new_store(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/loanbook/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, by: str | None = None) -> DataFrame:
    """The rows written once as Parquet under the shared folder, and read back.

    Unlike a checkpoint it lets every later reader scan only the columns and
    row groups that it needs, and only the rows of one value of ``by``.
    """
    path = new_store(df.sparkSession, label)
    writer = df.write.partitionBy(by) if by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
