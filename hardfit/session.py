"""Session helpers: checkpoint folder, fresh output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``
    from the session's configuration. Only a local-mode session without either
    gets a fresh folder of its own; a cluster without one is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        conf = tempfile.mkdtemp(prefix="hardfit-checkpoints-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The table survives the loss of executors (unlike cached or locally
    checkpointed blocks), is computed in one job, and later reads prune its
    columns. Each call writes a new folder.
    """
    spark = df.sparkSession
    path = fresh_folder(checkpoint_dir(spark) + "/tables", "t")
    df.write.parquet(path)
    return spark.read.parquet(path)


def fresh_folder(base: str, name: str) -> str:
    """A new, unused folder path under ``base`` for one run's outputs."""
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
