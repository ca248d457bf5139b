"""Where jobs keep the tables they write for themselves.

Lineage is cut with ``DataFrame.checkpoint`` or with tables written below the
shared folder named by ``spark.checkpoint.dir``. A session without that setting
uses a folder in its warehouse, which all executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; where none is set, one in the warehouse."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
        root = sc.getCheckpointDir()
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name below the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/sunscore-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage (reliable checkpoint), so the
    plans that reuse it do not rerun the sample scans and fits and a lost
    executor does not force their recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new work table and read back. Unlike a checkpoint, a
    table has a known size, so joins broadcast it only if it is small."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
