"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.config import reliable_checkpoint

#: A partition holds about this many links, which bounds the memory of a task.
PARTITION_LINKS = 1_000_000


def connected_components(links: DataFrame, partition_links: int = PARTITION_LINKS) -> DataFrame:
    """``member`` and ``root``, the smallest member it is linked with, for every linked value but roots.

    ``links`` has two bigint columns ``a`` and ``b``; links of a value with itself or with null are
    ignored. Every partition first reduces its own links to stars around the smallest value, which
    settles links that fit into one. Otherwise, rounds tie everything around a value to the
    smallest value there, first among larger neighbours, then among smaller ones, until only
    stars are left. Counts of rounds grow with the logarithm of a component's size.
    """
    links = reliable_checkpoint(links.select("a", "b").where("a != b"))
    while True:
        partitions = 1 + links.count() // partition_links
        links = reliable_checkpoint(links.coalesce(partitions).mapInArrow(_reduce_to_stars, "a bigint, b bigint"))
        if links.rdd.getNumPartitions() == 1 or _only_stars(links):
            return links.select(F.col("a").alias("member"), F.col("b").alias("root"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("least"))
        nearest = nearest.select("a", F.least("a", "least").alias("least"))
        links = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        nearest = links.groupBy("a").agg(F.min("b").alias("least"))
        around = links.join(nearest, "a")
        links = reliable_checkpoint(
            around.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(nearest.select("a", F.col("least").alias("b")))
            .distinct()
        )


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components of a partition's links, each as links of its members with the smallest one."""
    held = [np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches if len(batch)]
    if not held:
        return
    values, ends = np.unique(np.concatenate(held, axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(values))
    while (root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    member = root != np.arange(len(values))
    yield pa.record_batch({"a": values[member], "b": values[root[member]]})


def _only_stars(links: DataFrame) -> bool:
    """Whether every value is tied to one smaller value at most, and to none if others are tied to it."""
    ends = links.select(F.col("a").alias("value"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("value"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    return ends.groupBy("value").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()
