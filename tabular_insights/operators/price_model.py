"""What a listing should cost: least squares on size, room type and area."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.operators.listings import distinct_listings

SIZES = ["accommodates", "bathrooms", "bedrooms"]


class PriceModel(NamedTuple):
    """ln(price) = weights of ``terms`` + the area's effect.

    ``seen`` tells for each room type and each size that may be missing whether a fitted listing
    had it; others can't be priced. ``areas`` has the effect of each area.
    """

    terms: list[tuple[str, Column]]
    weights: np.ndarray
    seen: Column
    areas: DataFrame


def _number(column: str) -> Column:
    """NaN and infinite numbers as null."""
    return F.when(F.abs(column) < float("inf"), F.col(column))


def priced_listings(listings: DataFrame, *others: str) -> DataFrame:
    """One row per listing: its id, price, sizes, room type, area (without case and outer spaces) and ``others``."""
    rows = distinct_listings(listings.select("listing_id", "price", *SIZES, "room_type", "neighbourhood", *others))
    numbers = [_number(c).cast("double").alias(c) for c in ("price", *SIZES)]
    return rows.select("listing_id", *numbers, "room_type", F.trim(F.lower("neighbourhood")).alias("area"), *others)


def fit_prices(rows: DataFrame) -> PriceModel:
    """Fit ``rows`` of :func:`priced_listings` that have a price above zero, by ordinary least squares.

    A missing size has an effect of its own instead of a weight. Areas may be many: their effects
    are taken out of the sums of squares area by area, which leaves one small system of equations
    for all other terms. Room types are taken to be a short list.
    """
    fitted = rows.where("price > 0")
    missing = [F.count_if(F.col(c).isNull()).alias(f"no_{c}") for c in SIZES]
    means = fitted.agg(*[F.avg(c).alias(c) for c in SIZES], *missing, F.avg(F.log("price")).alias("price")).first()
    room_types = [r["room_type"] for r in fitted.select("room_type").distinct().collect()]
    # Sizes are counted from their mean, which keeps the sums small.
    terms = [(c, F.coalesce(F.col(c) - F.lit(means[c] or 0.0), F.lit(0.0))) for c in SIZES]
    terms += [(f"no {c}", F.col(c).isNull().cast("double")) for c in SIZES if means[f"no_{c}"]]
    terms += [(f"room {r}", F.col("room_type").eqNullSafe(F.lit(r)).cast("double")) for r in room_types]
    seen = F.lit(False)
    for r in room_types:
        seen = seen | F.col("room_type").eqNullSafe(F.lit(r))
    for c in SIZES:
        seen = seen & (F.lit(bool(means[f"no_{c}"])) | F.col(c).isNotNull())

    k = len(terms)
    named = [x.alias(f"x{i}") for i, (_, x) in enumerate(terms)] + [(F.log("price") - F.lit(means["price"] or 0.0)).alias(f"x{k}")]
    pairs = [(i, j) for i in range(k + 1) for j in range(i, k + 1)]
    sums = fitted.select("area", *named).groupBy("area").agg(
        F.count("*").alias("n"), *[F.sum(f"x{i}").alias(f"s{i}") for i in range(k + 1)],
        *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}_{j}") for i, j in pairs],
    ).persist()
    try:
        within = sums.agg(*[F.sum(F.col(f"p{i}_{j}") - F.col(f"s{i}") * F.col(f"s{j}") / F.col("n")).alias(f"p{i}_{j}") for i, j in pairs]).first()
        square = np.zeros((k + 1, k + 1))
        for i, j in pairs:
            square[i, j] = square[j, i] = within[f"p{i}_{j}"] or 0.0
        # Terms may depend on each other, such as room types on the constant: the shortest solution is taken.
        weights = np.linalg.lstsq(square[:k, :k], square[:k, k], rcond=1e-10)[0]
    finally:
        sums.unpersist()
    rest = F.col(f"s{k}")
    for i, w in enumerate(weights):
        rest = rest - F.lit(float(w)) * F.col(f"s{i}")
    return PriceModel(terms, weights, seen, sums.select("area", (rest / F.col("n") + F.lit(means["price"] or 0.0)).alias("effect")))


def estimate_prices(listings: DataFrame) -> DataFrame:
    """``listing_id``, ``price``, ``expected_price`` and their ``ratio`` for every listing.

    The expected price is null where no listing with a price has the same area or room type, or
    lacks the same size. Copies of a listing count once.
    """
    rows = priced_listings(listings)
    model = fit_prices(rows)
    value = F.col("effect")
    for (_, x), w in zip(model.terms, model.weights):
        value = value + F.lit(float(w)) * x
    areas = model.areas.withColumnRenamed("area", "of_area")
    priced = rows.join(areas, F.col("area").eqNullSafe(F.col("of_area")), "left").select(
        "listing_id", "price", F.when(model.seen, F.exp(value)).alias("expected_price")
    )
    return priced.withColumn("ratio", F.col("price") / F.col("expected_price"))
