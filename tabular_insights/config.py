"""Where jobs keep checkpoints and outputs, and how they find their input tables.

On a cluster the shared folder comes from ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint directory). Only a local session may fall back to a fresh temporary folder; a
cluster session without a shared folder is refused rather than writing to one machine's disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "tabular_insights.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-visible folder for checkpoints; set on the context if it was unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster job needs a shared folder for "
                "checkpoints and outputs"
            )
        configured = tempfile.mkdtemp(prefix="tabular-insights-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder for one run's outputs, under the output root."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{shared_dir(spark)}/outputs"
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table with its stored schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps depend on a fixed partition layout, so that a recomputation after a
    lost executor cannot see different partitions, and where several outputs read one result.
    Writing a checkpoint runs its own job over the data; the rows are persisted (memory, then
    disk) for the length of that write so it does not compute them a second time.
    """
    shared_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
