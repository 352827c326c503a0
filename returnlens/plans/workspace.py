"""Shared working folders for jobs that write intermediate or output tables.

Jobs write under the session's checkpoint folder (``spark.checkpoint.dir``, or
the folder set with ``SparkContext.setCheckpointDir``), which on a cluster is
shared storage every executor can reach. Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Where none is configured, a session on this machine alone takes a temporary
    folder; on a cluster that is an error, as executors would not share it.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and (context.master == "local" or context.master.startswith("local[")):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="returnlens-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (a folder on shared storage) before running this job")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/returnlens/{job}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder`` and read it back.

    This computes ``df`` once and cuts its lineage, so several later uses (or a
    lost executor) read the stored rows instead of recomputing them; use it
    for small intermediate results reused by several branches or rounds.
    """
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)
