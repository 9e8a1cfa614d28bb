"""The shopping-basket export: one headerless CSV line per basket, any number of products.

The export arrives as a table of text lines (``line_id``, ``store_code``, ``bought_at``,
``received_at``, ``line``). A line may be delivered twice; both copies are equal in every
column, so ``line_id`` identifies a basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.functions import strip_line_ending, with_csv_fields

BASKET_KEY = "line_id"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder as one row per line (``value``), blank lines included."""
    return spark.read.text(path)


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """Read a ragged CSV text file into one basket (``items: array<string>``) per line."""
    return with_csv_fields(read_lines(spark, path), "value", "items", keep=[])


def basket_text(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The export as plain text: ``line_id`` and the line without its carriage return.

    Every stored row is kept, re-delivered copies included, as a text reader would see them.
    """
    return lines.select(BASKET_KEY, strip_line_ending(F.col(line_col)).alias("value"))


def distinct_baskets(lines: DataFrame, key: str = BASKET_KEY) -> DataFrame:
    """One row per basket: drops re-delivered copies of a line.

    This is the one shuffle of raw line text in the basket jobs. Copies delivered close
    together are already removed by the map-side partial aggregation.
    """
    return lines.dropDuplicates([key])


def parsed_items(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``items``, the parsed basket, dropping the raw line."""
    return with_csv_fields(lines, line_col, "items")


def parse_basket_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One parsed basket per distinct ``line_id``, with the line's store and timestamps."""
    return parsed_items(distinct_baskets(lines), line_col).select(
        BASKET_KEY, "store_code", "bought_at", "received_at", "items"
    )
