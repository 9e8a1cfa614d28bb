"""Streaming listing reports.

Listings carry no arrival time, so a listing already counted is recognised by
``dropDuplicates(["listing_id"])``, whose state keeps one entry per listing id. On a large
deployment use the RocksDB state store provider so this state lives on local disk rather than
on the executor heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.operators.profiling import null_counts
from tabular_insights.streaming.runner import drain, snapshot_publisher


def _distinct(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["listing_id"])


def price_summary(stream: DataFrame, out_dir: str, checkpoint_dir: str):
    """Publish min and max price and the count of priced listings after each batch."""
    listings = _distinct(stream.select("listing_id", "price"))
    summary = listings.agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.count("price").alias("row_count")
    )
    writer = summary.writeStream.outputMode("complete").foreachBatch(snapshot_publisher(out_dir))
    return drain(writer, checkpoint_dir)


def capacity_by_price_rating(stream: DataFrame, out_dir: str, checkpoint_dir: str):
    """Publish capacity per (price, rating) group of distinct listings after each batch."""
    listings = _distinct(stream.select("listing_id", "price", "review_scores_rating", "accommodates"))
    groups = listings.groupBy("price", "review_scores_rating").agg(F.sum("accommodates").alias("capacity"))
    writer = groups.writeStream.outputMode("complete").foreachBatch(snapshot_publisher(out_dir))
    return drain(writer, checkpoint_dir)


def listing_null_profile(stream: DataFrame, out_dir: str, checkpoint_dir: str):
    """Publish null counts per column over every stored row after each batch."""
    writer = null_counts(stream).writeStream.outputMode("complete").foreachBatch(snapshot_publisher(out_dir))
    return drain(writer, checkpoint_dir)
