"""Forecasts of weekly demand per store and product, by exponential smoothing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.config import reliable_checkpoint
from tabular_insights.functions import utc_date
from tabular_insights.operators.baskets import basket_products

WEIGHTS = tuple(k / 10 for k in range(1, 10))


def weekly_purchases(lines: DataFrame) -> tuple[DataFrame, int]:
    """Purchases per store, product and week, and the number of whole weeks.

    A week starts on Monday, 00:00 UTC, and is that of the purchase, however late a line arrived.
    The weeks of the first and the last purchase may be incomplete and are left out. ``week`` counts
    from 0; weeks without a purchase have no row. ``next_week`` is the Monday after the last week.
    """
    monday = F.trunc(utc_date(F.col("bought_at")), "week")
    first, last = lines.agg(F.min(monday), F.max(monday)).first()
    n_weeks = max(0, (last - first).days // 7 - 1) if first else 0
    weeks = lines.withColumn("week", (F.date_diff(monday, F.lit(first).cast("date")) / 7 - 1).cast("int"))
    sold = basket_products(weeks.where(F.col("week").between(0, n_weeks - 1)), keep=("store_code", "week"))
    counts = sold.groupBy("store_code", "product", "week").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("next_week", F.lit(last).cast("date")), n_weeks


def smooth(sales: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Final expectations and summed squared errors of each series (column of ``sales``) and weight.

    The expectation starts as the first week's sales; each later week moves it towards its own
    sales by the weight's share of the difference.
    """
    expected = np.repeat(sales[0][:, None].astype(float), len(weights), axis=1)
    errors = np.zeros_like(expected)
    for week in sales[1:]:
        difference = week[:, None] - expected
        errors += difference**2
        expected += weights * difference
    return expected, errors


def forecast_demand(lines: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``store_code``, ``product``, ``week`` and ``forecast``: purchases expected in the coming week.

    All series share the weight whose forecasts of past weeks had the smallest squared errors
    (the smallest of several such weights). Products that a store sold in no whole week are left
    out. Copies of a line count once.
    """
    counts, n_weeks = weekly_purchases(lines)
    # A series has one entry per week at most.
    series = counts.groupBy("store_code", "product", "next_week").agg(F.collect_list("week").alias("weeks"), F.collect_list("n").alias("n"))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sales = np.zeros((n_weeks, len(batch)))
            own = np.repeat(np.arange(len(batch)), batch["weeks"].value_lengths().to_numpy())
            sales[batch["weeks"].flatten().to_numpy(), own] = batch["n"].flatten().to_numpy()
            if len(batch):
                found = [pa.array(list(x), pa.list_(pa.float64())) for x in smooth(sales, np.array(weights))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], *found], ["store_code", "product", "week", "expected", "errors"])

    schema = "store_code string, product string, week date, expected array<double>, errors array<double>"
    expected = reliable_checkpoint(series.mapInArrow(expect, schema))
    errors = expected.agg(*[F.sum(F.col("errors")[i]) for i in range(len(weights))]).first()
    best = min(range(len(weights)), key=lambda i: (errors[i] or 0.0, weights[i]))
    return expected.select("store_code", "product", "week", F.col("expected")[best].alias("forecast"))
