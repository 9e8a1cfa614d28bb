"""Streaming queries over a folder of tables: each takes ``(spark, tables_dir)``, runs a streaming
report over the stored table until everything in it has been processed, and returns what the
report has published.

The files of a stored table are the stream's input as they are; nothing is copied first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabular_insights.config import fresh_dir, read_table, table_path
from tabular_insights.plans.sample_queries import fit_sample_model
from tabular_insights.streaming import baskets, listings, samples
from tabular_insights.streaming.runner import latest_version, read_landing, read_snapshot


def table_stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A stream over the files of a stored table.

    A stream reads folders or patterns but no single file, so the path is given as a pattern that
    only the table itself matches.
    """
    path = table_path(tables_dir, table)
    return read_landing(spark, f"{path[:-1]}[{path[-1]}]", read_table(spark, tables_dir, table).schema)


def _published(spark: SparkSession, tables_dir: str, table: str, report: Callable) -> DataFrame:
    root = fresh_dir(spark, "stream")
    report(table_stream(spark, tables_dir, table), f"{root}/out", f"{root}/checkpoint")
    return read_snapshot(spark, f"{root}/out")


def stream_ingest_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed basket table that the ingest stream appends to."""
    return _published(spark, tables_dir, "basket_lines", baskets.ingest_baskets)


def stream_product_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per product over distinct baskets."""
    return _published(spark, tables_dir, "basket_lines", baskets.product_frequency)


def stream_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product with the earliest arrival of a line that holds it."""
    return _published(spark, tables_dir, "basket_lines", baskets.distinct_products)


def stream_daily_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per purchase day and product."""
    return _published(spark, tables_dir, "basket_lines", baskets.daily_product_counts)


def stream_hourly_product_counts_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per purchase hour and product, for the hours that the watermark has closed."""
    return _published(spark, tables_dir, "basket_lines", baskets.hourly_product_counts)


def stream_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most purchased products."""
    return _published(spark, tables_dir, "basket_lines", baskets.top_products)


def stream_baskets_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct baskets and product occurrences per store."""
    return _published(spark, tables_dir, "basket_lines", baskets.baskets_by_store)


def stream_basket_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top five of the basket report that is refreshed after every batch."""
    root = fresh_dir(spark, "stream")
    baskets.basket_report(table_stream(spark, tables_dir, "basket_lines"), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{latest_version(spark, f'{root}/out')}/top_products").select("product", "n")


def stream_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest price and the number of priced listings."""
    return _published(spark, tables_dir, "listings", listings.price_summary)


def stream_capacity_by_price_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity per price and rating."""
    return _published(spark, tables_dir, "listings", listings.capacity_by_price_rating)


def stream_listing_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column over all stored listings."""
    return _published(spark, tables_dir, "listings", listings.listing_null_profile)


def stream_score_new_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted class of every new sample, by a model fitted on the stored samples."""
    model = fit_sample_model(spark, tables_dir, "l1")

    def score(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
        samples.score_new_samples(model, stream, out_dir, checkpoint_dir)

    return _published(spark, tables_dir, "new_samples", score)
