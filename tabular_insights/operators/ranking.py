"""Ranks and top-k lists that never pull a whole table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_insights.config import reliable_checkpoint

_PART = "_rank_part"
_ROW = "_rank_row"
_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition (TakeOrderedAndProject), so no global sort happens.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its 1-based position in ``order``, which must be a total order.

    A row number over an unpartitioned window would move every row into one task. Instead the
    rows are range-partitioned and sorted by Spark's distributed sort, the sorted result is
    checkpointed so its partition layout cannot change on recomputation, each partition's row
    count is taken, and a row's rank is its partition's offset plus its place in the partition.
    The offsets table has one row per partition, so broadcasting it is always cheap.
    """
    ordered = reliable_checkpoint(df.orderBy(*order))
    placed = ordered.withColumn(_PART, F.spark_partition_id()).withColumn(_ROW, F.monotonically_increasing_id())
    sizes = placed.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_part = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), _ROW_BITS)
    return (
        placed.join(F.broadcast(offsets), _PART)
        .withColumn(rank_col, (F.col("_offset") + in_part + 1).cast("int"))
        .drop(_PART, _ROW, "_offset")
    )


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group, with their rank inside the group.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so a
    group with many rows sends at most ``k`` rows per map partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
