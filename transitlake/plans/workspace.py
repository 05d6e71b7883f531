"""Working folders of jobs that write files.

Jobs write under the folder the session names in ``spark.checkpoint.dir``, which on a cluster
is shared storage that survives the loss of an executor. Only a local session without that
setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the context if only the configuration names it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    try:
        conf = conf or spark.conf.get("spark.checkpoint.dir")
    except Exception:
        conf = conf or None
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        conf = tempfile.mkdtemp(prefix="transitlake-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once as Parquet and read from there: a fraction of a checkpoint's size."""
    path = f"{new_workspace(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
