"""The listing job: price summary, premium room averages and the capacity of the cheapest,
best-rated group.

The three reports are scheduled in that order, the capacity after both summaries. They all read
one small table of per-(price, rating) partial results over distinct listings, computed once
from a pruned scan and checkpointed, so the listing table is scanned and shuffled only once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.config import reliable_checkpoint
from tabular_insights.operators.listings import listing_group_partials, summary_from_partials
from tabular_insights.sinks import write_csv


@dataclass(frozen=True)
class ListingOutputs:
    """Where the listing job writes its three CSV outputs."""

    price_summary: str
    premium_averages: str
    capacity: str

    @classmethod
    def under(cls, root: str) -> "ListingOutputs":
        return cls(f"{root}/price_summary", f"{root}/premium_averages", f"{root}/capacity")


def listing_report(listings: DataFrame, outputs: ListingOutputs) -> DataFrame:
    """Run the listing job and return its one-row summary.

    Columns: ``min_price``, ``max_price``, ``row_count``, ``avg_bathrooms``, ``avg_bedrooms``,
    ``capacity``. Every output replaces an earlier one, so a rerun after a stop gives the same
    files.
    """
    groups = reliable_checkpoint(listing_group_partials(listings))
    summary = reliable_checkpoint(summary_from_partials(groups))
    write_csv(summary.select("min_price", "max_price", "row_count"), outputs.price_summary)
    write_csv(summary.select("avg_bathrooms", "avg_bedrooms"), outputs.premium_averages)
    write_csv(summary.select("capacity"), outputs.capacity, header=False, single_file=False)
    return summary.select(
        "min_price", "max_price", "row_count", "avg_bathrooms", "avg_bedrooms", F.col("capacity")
    )
