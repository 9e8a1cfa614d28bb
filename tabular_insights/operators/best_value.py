"""Listings worth choosing from: no other is as cheap, as large and as well rated."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.operators.listings import distinct_listings

_GROUP = ["area", "room_type"]
_OFFER = ["price", "accommodates", "review_scores_rating"]


class Frontier:
    """The best rating offered so far for at least so many guests, as a descending staircase."""

    def __init__(self) -> None:
        self.guests: list[float] = []
        self.ratings: list[float] = []

    def add(self, guests: float, rating: float) -> bool:
        """Add an offer, unless an earlier one takes as many guests and is rated as high."""
        i = bisect_left(self.guests, guests)
        if i < len(self.guests) and self.ratings[i] >= rating:
            return False
        end = i + (i < len(self.guests) and self.guests[i] == guests)
        while i and self.ratings[i - 1] <= rating:
            i -= 1
        self.guests[i:end], self.ratings[i:end] = [guests], [rating]
        return True


def _unbeaten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that no other of their group beats. Groups come one after another, cheapest first."""
    group, frontier = None, Frontier()
    for batch in batches:
        kept = []
        for *own, guests, rating in zip(*[batch[c].to_pylist() for c in [*_GROUP, *_OFFER[1:]]]):
            if own != group:
                group, frontier = own, Frontier()
            kept.append(frontier.add(guests, rating))
        yield batch.filter(pa.array(kept, pa.bool_()))


def best_value(listings: DataFrame) -> DataFrame:
    """Listings that no other one of their area and room type beats.

    One listing beats another if it costs no more, takes no fewer guests and is rated no lower,
    and is better in one of these. Equal offers stay or go together. Areas are compared without
    case and outer spaces; a missing area is one of its own. Listings without a price, size or
    rating take no part.

    Only the lowest price for each size and rating can win, so no more than these are compared,
    and a task keeps nothing but the current group's frontier in memory.
    """
    rows = listings.select("listing_id", F.trim(F.lower("neighbourhood")).alias("area"), "room_type", *_OFFER)
    for c in _OFFER:
        rows = rows.where(F.col(c).isNotNull() & ~F.isnan(c))
    lowest = rows.groupBy(*_GROUP, *_OFFER[1:]).agg(F.min("price").alias("price")).select(*_GROUP, *_OFFER)
    in_order = lowest.repartition(*_GROUP).sortWithinPartitions(*_GROUP, "price", F.desc("accommodates"), F.desc("review_scores_rating"))
    best = in_order.mapInArrow(_unbeaten, in_order.schema).alias("best")
    same = [rows[c].eqNullSafe(F.col(f"best.{c}")) for c in [*_GROUP, *_OFFER]]
    # Copies of a listing change nothing above, so only the few winners need to lose theirs.
    return distinct_listings(rows.join(best, same, "left_semi"))
