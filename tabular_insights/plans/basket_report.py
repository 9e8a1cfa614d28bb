"""The basket job: distinct product list, distinct product count and the five most purchased.

All three reports come from one table of product frequencies over distinct baskets, which is
computed once (one shuffle of raw lines to drop re-delivered copies, one aggregation) and
checkpointed. The table has one row per product, far smaller than the export.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.config import reliable_checkpoint
from tabular_insights.operators.baskets import by_frequency, explode_items, product_frequency
from tabular_insights.operators.ranking import top_k
from tabular_insights.sinks import write_lines, write_ranked, write_scalar
from tabular_insights.sources import read_baskets

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BasketOutputs:
    """Where the basket job writes: product list, count and top list."""

    products: str
    count: str
    top: str

    @classmethod
    def under(cls, root: str) -> "BasketOutputs":
        return cls(f"{root}/products.txt", f"{root}/product_count.txt", f"{root}/top_products.txt")


def basket_report(lines: DataFrame, outputs: BasketOutputs, k: int = 5) -> DataFrame:
    """Run the basket job over raw basket lines and return the top ``k`` (``product``, ``n``).

    Writes the product list and the top list, replacing earlier ones, and then the count,
    which refuses to replace an earlier count output: a rerun over the same outputs refreshes
    the list and the top five and then fails on the count, leaving it unchanged.
    """
    return _report(product_frequency(lines), outputs, k)


def basket_report_from_text(spark: SparkSession, path: str, outputs: BasketOutputs, k: int = 5) -> DataFrame:
    """Run the basket job over headerless CSV text files, where every line is a basket of its own.

    Nothing in such files marks re-delivered lines, so equal lines all count. Outputs and result
    are those of :func:`basket_report`.
    """
    items = explode_items(read_baskets(spark, path), keep=())
    return _report(items.groupBy("product").agg(F.count(F.lit(1)).alias("n")), outputs, k)


def _report(frequency: DataFrame, outputs: BasketOutputs, k: int) -> DataFrame:
    frequency = reliable_checkpoint(frequency)
    write_lines(frequency, "product", outputs.products)
    top = top_k(frequency, by_frequency(), k)
    write_ranked(top, "product", "n", by_frequency(), outputs.top)
    # Last, so that a rerun still replaces the list and the top five before the existing count
    # output makes it stop.
    count = frequency.agg(F.count(F.lit(1)).alias("n_products"))
    write_scalar(count, "n_products", outputs.count)
    log.info("basket report written to %s", outputs)
    return top.select("product", "n")
