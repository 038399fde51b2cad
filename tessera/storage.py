"""Where jobs write: folders under the cluster's shared checkpoint location.

Jobs that write tables, quarantine folders or lineage checkpoints put them below the folder the
session names in ``spark.checkpoint.dir``, which every executor can reach. The setting is read
from the session; only a local-mode session without one (a test or a laptop run) gets a fresh
temporary folder, because a machine-local folder is invisible to executors on other hosts.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, configuring one only for a local-mode session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="tessera-")
    if not configured:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a location all executors can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder for one run of the job ``name``."""
    return f"{shared_root(spark).rstrip('/')}/tessera/{name}-{uuid.uuid4().hex[:16]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the session's shared folder and read back.

    Cuts the lineage of a result that several later steps read, so that it is computed once and
    a lost executor only costs a re-read.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
