"""Approximate basket statistics with bounded memory per task.

* Distinct products: HyperLogLog++ (``approx_count_distinct``), a fixed-size register array
  merged across tasks; no shuffle of product names at all.
* Top products: a frequent-items sketch (``approx_top_k``) that tracks a fixed number of products
  per task and is merged across tasks. With 10,000 tracked products an estimate is off by less
  than 0.03% of all occurrences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.operators.baskets import basket_products, line_products
from tabular_insights.operators.ranking import top_k


def approx_distinct_product_count(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products (``n_products_estimate``), relative standard error ``rsd``.

    Re-delivered lines cannot change a distinct count, so copies are not removed.
    """
    return line_products(lines).agg(
        F.approx_count_distinct("product", rsd).cast("double").alias("n_products_estimate")
    )


def approx_top_products(lines: DataFrame, k: int = 5, tracked: int = 10_000) -> DataFrame:
    """Estimated ``k`` most purchased products (``product``, ``n_estimate``, ``rank``)."""
    top = basket_products(lines).agg(F.expr(f"approx_top_k(product, {k}, {tracked})").alias("top"))
    estimates = top.select(F.inline("top").alias("product", "n_estimate"))
    return top_k(estimates, [F.col("n_estimate").desc(), F.col("product").asc()], k)
