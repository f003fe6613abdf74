"""Session-level helpers: where jobs keep checkpoints and staged outputs.

Streaming checkpoints, sink folders and result tables must live on storage that
every executor and a restarted driver can reach.  Jobs therefore place them
under the folder the cluster names in ``spark.checkpoint.dir``.  Only a local
session with no such setting gets a private folder, so that tests and
notebooks work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    That is the folder named by ``spark.checkpoint.dir``, or the folder the
    application registered with ``SparkContext.setCheckpointDir``.  On a
    local session with neither, a fresh folder is created and registered.
    On a cluster one of them is required: a machine-local folder would
    vanish with its executor.
    """
    base = spark.conf.get(CHECKPOINT_KEY, None)
    if base:
        return base.rstrip("/")
    sc = spark.sparkContext
    registered = sc.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ripplet-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ripplet/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
