"""Text outputs. Each is a Spark output folder of part files, written in parallel unless the
report is small and must be one file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.functions import python_tuple_text


def write_lines(df: DataFrame, col: str, path: str, mode: str = "overwrite") -> None:
    """One value per line, unquoted and untrimmed, UTF-8; replaces earlier output by default."""
    df.select(F.col(col).cast("string").alias("value")).write.mode(mode).text(path)


def write_scalar(df: DataFrame, col: str, path: str, caption: str = "Count:", mode: str = "errorifexists") -> None:
    """One file of two lines, the caption and the value; by default fails if ``path`` exists.

    The existence check happens before any task runs, so a refused write leaves the old
    output untouched.
    """
    text = F.concat(F.lit(caption + "\n"), F.col(col).cast("string")).alias("value")
    df.select(text).coalesce(1).write.mode(mode).text(path)


def write_ranked(
    df: DataFrame, item: str, count: str, order: list[Column], path: str, mode: str = "overwrite"
) -> None:
    """``('name', n)`` lines in ``order``, in one file; for short ranked reports such as a top five.

    The rows are sorted after they are brought into one partition, because a shuffle does not
    keep order.
    """
    one = df.coalesce(1).sortWithinPartitions(*order)
    one.select(python_tuple_text(F.col(item), F.col(count)).alias("value")).write.mode(mode).text(path)


def read_lines_back(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read a text output as lines (``value``); with ``numbered``, add ``line_no`` from 1.

    Numbering follows the file's line order and is meant for single-file outputs.
    """
    lines = spark.read.text(path, lineSep="\n")
    if not numbered:
        return lines
    one = lines.coalesce(1).withColumn("line_no", (F.monotonically_increasing_id() + 1).cast("int"))
    return one.select("line_no", "value")
