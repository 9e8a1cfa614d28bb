"""Streaming basket reports.

Re-delivered lines are dropped by ``line_id`` with streaming deduplication, whose state keeps
one entry per line id, so a copy is recognised however late it lands and in whatever order the
lines arrive. On a large deployment this state belongs in the RocksDB state store.

Where an export is known to land in arrival order, ``lateness`` (for example ``"1 day"``)
bounds the state instead: deduplication then runs within a watermark on ``received_at``. A copy
carries its original's ``received_at``, so it either meets the original in the state or is
older than the watermark and is discarded as late. An original line that lands later than the
allowance would be discarded too, which is why this is not the default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.functions import with_csv_fields
from tabular_insights.operators.baskets import by_frequency
from tabular_insights.operators.ranking import top_k
from tabular_insights.sinks import write_lines, write_scalar
from tabular_insights.streaming.runner import drain, publisher, snapshot_publisher

def distinct_lines(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Drop re-delivered copies of a line: exactly, or within ``lateness`` of arrival time."""
    if lateness is None:
        return stream.dropDuplicates(["line_id"])
    return stream.withWatermark("received_at", lateness).dropDuplicatesWithinWatermark(["line_id"])


def _items(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    items = with_csv_fields(lines, "line", "_items", keep=keep)
    return items.select(*keep, F.explode_outer("_items").alias("product")).where(F.col("product").isNotNull())


def ingest_baskets(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, lateness: str | None = None, until_idle: bool = True
):
    """Append each distinct line, parsed, to a Parquet basket table (exactly once).

    With ``until_idle`` the query drains what has landed and stops; otherwise it keeps running
    and the caller owns the returned query.
    """
    baskets = with_csv_fields(
        distinct_lines(stream, lateness), "line", "items", keep=["line_id", "store_code", "bought_at", "received_at"]
    )
    writer = baskets.writeStream.format("parquet").outputMode("append").option("path", table_dir)
    return drain(writer, checkpoint_dir, until_idle)


def running_frequency(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Running occurrences per product over distinct lines."""
    return _items(distinct_lines(stream, lateness)).groupBy("product").agg(F.count(F.lit(1)).alias("n"))


def product_frequency(stream: DataFrame, out_dir: str, checkpoint_dir: str, lateness: str | None = None):
    """Publish running product counts after each batch."""
    writer = running_frequency(stream, lateness).writeStream.outputMode("complete").foreachBatch(
        snapshot_publisher(out_dir)
    )
    return drain(writer, checkpoint_dir)


def top_products(stream: DataFrame, out_dir: str, checkpoint_dir: str, k: int = 5, lateness: str | None = None):
    """Publish the current top ``k`` products after each batch."""
    writer = running_frequency(stream, lateness).writeStream.outputMode("complete").foreachBatch(
        snapshot_publisher(out_dir, lambda counts: top_k(counts, by_frequency(), k))
    )
    return drain(writer, checkpoint_dir)


def distinct_products(stream: DataFrame, out_dir: str, checkpoint_dir: str):
    """Publish every product seen so far with the earliest arrival of a line holding it.

    Copies of a line cannot add a product or an earlier arrival, so none are removed.
    """
    seen = _items(stream, keep=("received_at",)).groupBy("product").agg(F.min("received_at").alias("first_seen"))
    writer = seen.writeStream.outputMode("complete").foreachBatch(snapshot_publisher(out_dir))
    return drain(writer, checkpoint_dir)


def daily_product_counts(stream: DataFrame, out_dir: str, checkpoint_dir: str, lateness: str | None = None):
    """Counts per UTC day of purchase and product; late lines update their own day.

    There is no watermark on the purchase time, so no line is dropped for lateness; the state
    holds one count per day and product.
    """
    lines = distinct_lines(stream, lateness).where(F.col("bought_at").isNotNull())
    counts = _items(lines, keep=("bought_at",)).groupBy(F.window("bought_at", "1 day"), "product").agg(
        F.count(F.lit(1)).alias("n")
    )
    flat = counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "product", "n"
    )
    writer = flat.writeStream.outputMode("complete").foreachBatch(snapshot_publisher(out_dir))
    return drain(writer, checkpoint_dir)


def hourly_product_counts(stream: DataFrame, table_dir: str, checkpoint_dir: str, lateness: str = "2 hours"):
    """Hourly counts by purchase time, each hour written once the lateness allowance has passed.

    The watermark trails the latest purchase time seen by ``lateness``. An hour is written, once,
    in the micro-batch at whose end the watermark passes the hour's end; a line for an hour that
    was already written is discarded. (Spark judges lateness by the watermark reached at the end
    of the previous batch, so a line arriving in the very batch that closes its hour still
    counts.) Copies within the allowance are dropped by the deduplication state.
    """
    lines = (
        stream.where(F.col("bought_at").isNotNull())
        .withWatermark("bought_at", lateness)
        .dropDuplicatesWithinWatermark(["line_id"])
    )
    counts = _items(lines, keep=("bought_at",)).groupBy(F.window("bought_at", "1 hour"), "product").agg(
        F.count(F.lit(1)).alias("n")
    )
    flat = counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "product", "n"
    )
    writer = flat.writeStream.format("parquet").outputMode("append").option("path", table_dir)
    return drain(writer, checkpoint_dir)


def baskets_by_store(stream: DataFrame, out_dir: str, checkpoint_dir: str, lateness: str | None = None):
    """Running distinct baskets and product occurrences per store."""
    lines = with_csv_fields(distinct_lines(stream, lateness), "line", "items", keep=["store_code"])
    per_store = lines.groupBy("store_code").agg(
        F.count(F.lit(1)).alias("n_baskets"), F.sum(F.size("items")).cast("long").alias("n_items")
    )
    writer = per_store.writeStream.outputMode("complete").foreachBatch(snapshot_publisher(out_dir))
    return drain(writer, checkpoint_dir)


def basket_report(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, k: int = 5, lateness: str | None = None
):
    """The basket report refreshed after every batch: product list, count and top ``k``.

    Each batch publishes a new version of the report, a folder with ``products.txt``,
    ``product_count.txt`` and ``top_products`` as they are after that batch. The three always
    belong together; :func:`~tabular_insights.streaming.runner.latest_version` finds the newest.
    """

    def write(counts: DataFrame, folder: str) -> None:
        counts.persist()
        try:
            write_lines(counts, "product", f"{folder}/products.txt")
            write_scalar(counts.agg(F.count(F.lit(1)).alias("n_products")), "n_products", f"{folder}/product_count.txt")
            top_k(counts, by_frequency(), k).write.parquet(f"{folder}/top_products")
        finally:
            counts.unpersist()

    writer = running_frequency(stream, lateness).writeStream.outputMode("complete").foreachBatch(publisher(out_dir, write))
    return drain(writer, checkpoint_dir)
