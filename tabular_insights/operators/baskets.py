"""Basket analytics: products, their frequencies and rankings.

Inputs are raw basket lines (see :mod:`tabular_insights.sources.baskets`). Queries that only
ask which products exist skip the removal of re-delivered lines, because a copy adds no new
product; queries that count occurrences remove copies first.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabular_insights.functions import utc_date, with_csv_fields
from tabular_insights.operators.ranking import global_rank, top_k, top_k_per_group
from tabular_insights.sources.baskets import distinct_baskets, parse_basket_lines, parsed_items


def by_frequency() -> list:
    """Count descending, then product ascending in code-point order (UTF-8 byte order)."""
    return [F.col("n").desc(), F.col("product").asc()]


def explode_items(baskets: DataFrame, col: str = "items", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per product occurrence, with its 1-based ``position`` in the basket.

    An empty basket gives no rows; a repeated product gives one row per occurrence. (The outer
    explode and filter avoid an inferred filter that would re-evaluate ``col``.)
    """
    exploded = baskets.select(*keep, F.posexplode_outer(col).alias("position", "product"))
    return exploded.where(F.col("position").isNotNull()).withColumn("position", (F.col("position") + 1).cast("int"))


def line_products(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Products of raw lines, copies included: for questions copies cannot change.

    ``explode_outer`` plus a null filter gives the rows of ``explode``; plain ``explode`` would
    make the optimiser add a ``size(items) > 0`` filter below the parse and run it twice.
    """
    items = with_csv_fields(lines.select(*keep, line_col), line_col, "_items", keep=keep)
    return items.select(*keep, F.explode_outer("_items").alias("product")).where(F.col("product").isNotNull())


def basket_products(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Products of distinct baskets: one row per occurrence, re-delivered lines counted once."""
    return line_products(distinct_baskets(lines), line_col, keep)


def basket_count(lines: DataFrame) -> DataFrame:
    """``n_baskets`` (distinct line ids, empty baskets included) and ``n_lines`` (stored rows)."""
    return lines.agg(
        F.count_distinct("line_id").alias("n_baskets"), F.count(F.lit(1)).alias("n_lines")
    )


def distinct_products(lines: DataFrame) -> DataFrame:
    """Every product once. Map-side partial aggregation keeps the shuffle to distinct names."""
    return line_products(lines).distinct()


def distinct_product_count(lines: DataFrame) -> DataFrame:
    """The exact number of distinct products (``n_products``)."""
    return distinct_products(lines).agg(F.count(F.lit(1)).alias("n_products"))


def product_frequency(lines: DataFrame) -> DataFrame:
    """Occurrences per product over distinct baskets (``product``, ``n``).

    A hot product only costs one partial count per map task, so skew does not reach the
    shuffle.
    """
    return basket_products(lines).groupBy("product").agg(F.count(F.lit(1)).alias("n"))


def products_by_frequency(lines: DataFrame) -> DataFrame:
    """All products with ``rank``: by count descending, then product in code-point order."""
    return global_rank(product_frequency(lines), by_frequency())


def top_products(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most purchased products (``product``, ``n``, ``rank``)."""
    return top_k(product_frequency(lines), by_frequency(), k)


def top_products_by_store(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most purchased products of each store."""
    counts = basket_products(lines, keep=("store_code",)).groupBy("store_code", "product").agg(
        F.count(F.lit(1)).alias("n")
    )
    return top_k_per_group(counts, ["store_code"], by_frequency(), k).select("store_code", "product", "n", "rank")


def distinct_products_by_store(lines: DataFrame) -> DataFrame:
    """Per store: distinct baskets (empty ones included) and distinct products sold.

    Two narrow aggregations instead of one over exploded rows: basket ids come from a scan of
    two small columns, products from the parsed lines; only per-store results are joined.
    """
    baskets = lines.groupBy("store_code").agg(F.count_distinct("line_id").alias("n_baskets"))
    products = line_products(lines, keep=("store_code",)).groupBy("store_code").agg(
        F.count_distinct("product").alias("n_products")
    )
    return baskets.join(products, "store_code", "left").select(
        "store_code", "n_baskets", F.coalesce("n_products", F.lit(0)).cast("long").alias("n_products")
    )


def daily_product_frequency(lines: DataFrame) -> DataFrame:
    """Occurrences per UTC purchase day and product; a null purchase time is a null day."""
    items = basket_products(lines, keep=("bought_at",))
    return items.groupBy(utc_date(F.col("bought_at")).alias("day"), "product").agg(
        F.count(F.lit(1)).alias("n")
    )


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Number of distinct baskets per basket size (``n_items``, ``n_baskets``), empty ones as 0.

    Shows how the export is shaped: empty lines, ordinary baskets and the rare very long ones.
    """
    sizes = parse_basket_lines(lines).select(F.size("items").cast("int").alias("n_items"))
    return sizes.groupBy("n_items").agg(F.count(F.lit(1)).alias("n_baskets"))


def store_daily_baskets(lines: DataFrame) -> DataFrame:
    """Distinct baskets per store and UTC purchase day, with how many arrived a day or more late.

    ``n_late`` counts baskets received at least a day after they were paid for; a null purchase
    time is a null day and never late. Reads three narrow columns, never the line text.
    """
    baskets = distinct_baskets(lines.select("line_id", "store_code", "bought_at", "received_at"))
    late = F.unix_micros("received_at") - F.unix_micros("bought_at") >= 86_400_000_000
    return baskets.groupBy("store_code", utc_date(F.col("bought_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_baskets"), F.count_if(late).alias("n_late")
    )


def late_line_report(lines: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per store: distinct baskets, those received ``late_after_hours`` or more after purchase,
    their share, and the longest delay in hours (null when no basket has a purchase time).

    A check on till connectivity. Reads four narrow columns, never the line text.
    """
    baskets = distinct_baskets(lines.select("line_id", "store_code", "bought_at", "received_at"))
    delay_hours = (F.unix_micros("received_at") - F.unix_micros("bought_at")) / F.lit(3_600_000_000.0)
    per_store = baskets.groupBy("store_code").agg(
        F.count(F.lit(1)).alias("n_baskets"),
        F.count_if(delay_hours >= late_after_hours).alias("n_late"),
        F.max(delay_hours).alias("max_delay_hours"),
    )
    return per_store.select(
        "store_code",
        "n_baskets",
        "n_late",
        (F.col("n_late") / F.col("n_baskets")).alias("late_share"),
        "max_delay_hours",
    )


def preview_baskets(lines: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` different parsed baskets, in no stated order.

    Ids are chosen first, so that only the text of the lines shown is moved and parsed.
    """
    shown = F.broadcast(lines.select("line_id").distinct().limit(n))
    return parsed_items(distinct_baskets(lines.select("line_id", "line").join(shown, "line_id", "left_semi"))).select("line_id", "items")


@F.pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    """Names in composed Unicode form (NFC), which Spark has no function for."""
    return names.str.normalize("NFC")


def merged_spellings(lines: DataFrame) -> DataFrame:
    """Products merged over spellings that differ only in case, outer spaces or Unicode form.

    ``product`` is the most purchased spelling (ties: first in code-point order), ``spellings``
    lists all of them in order, and ``n`` counts the purchases under any. Only distinct names
    reach Python.
    """
    names = product_frequency(lines).withColumn("name", F.trim(F.lower(_composed("product"))))
    return names.groupBy("name").agg(
        F.min_by("product", F.struct(-F.col("n"), "product")).alias("product"),
        F.array_sort(F.collect_list("product")).alias("spellings"),
        F.sum("n").alias("n"),
    ).drop("name")
