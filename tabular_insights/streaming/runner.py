"""Running streaming queries and publishing their results."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def read_landing(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int = 1000) -> DataFrame:
    """A stream over Parquet files landing in a folder, oldest file first.

    A batch takes up to ``files_per_batch`` files, so that a full landing folder needs few batches.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )


def drain(writer: DataStreamWriter, checkpoint_dir: str, until_idle: bool = True) -> StreamingQuery:
    """Start ``writer`` with its checkpoint; with ``until_idle``, process everything available
    (in the configured batch sizes) and stop, as a scheduled incremental run does."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if until_idle:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_idle:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


#: A version of a report counts from when it holds this file.
_COMPLETE = "_PUBLISHED"
_VERSION = "version-"
#: Readers of a report may take this many new versions long before theirs is removed.
KEPT_VERSIONS = 3


def _at(spark: SparkSession, path: str):
    """A path and its file system."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def publisher(path: str, write: Callable[[DataFrame, str], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that publishes each batch as a new version of the report at ``path``.

    ``write(batch, folder)`` fills the version's folder. Readers see the version once all of it is
    written, and the one before until then, also when writing fails. Used with the complete output
    mode, where each batch carries the whole current result, so replaying a batch after a failure
    publishes the same report again. Older versions are removed if this function made them; a
    restarted stream leaves those of earlier runs.
    """
    published: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{path}/{_VERSION}{time.time_ns():020d}"
        write(batch, folder)
        marker, files = _at(spark, f"{folder}/{_COMPLETE}")
        files.create(marker).close()
        published.append(folder)
        while len(published) > KEPT_VERSIONS:
            old, files = _at(spark, published.pop(0))
            files.delete(old, True)

    return publish


def snapshot_publisher(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A :func:`publisher` of one table, the batch result."""
    return publisher(path, lambda batch, folder: (transform(batch) if transform else batch).write.parquet(folder))


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the report at ``path``, if there is one."""
    where, files = _at(spark, path)
    names = [f.getPath().getName() for f in files.listStatus(where)] if files.exists(where) else []
    for name in sorted((n for n in names if n.startswith(_VERSION)), reverse=True):
        if files.exists(_at(spark, f"{path}/{name}/{_COMPLETE}")[0]):
            return f"{path}/{name}"
    return None


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The last published result. A table that a stream appends to is read as it is."""
    return spark.read.parquet(latest_version(spark, path) or path)
