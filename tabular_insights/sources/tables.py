"""Parquet tables and small in-memory tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with the schema stored in its footer.

    Column pruning and filter pushdown reach the scan through Catalyst, so callers should
    select and filter on the returned DataFrame rather than read everything first.
    """
    return spark.read.parquet(path)


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: StructType | str) -> DataFrame:
    """A table from a few literal rows, such as probe samples to score."""
    return spark.createDataFrame(list(rows), schema)
