"""Rental-listing reports: price range, premium room sizes and group capacity.

A listing is one ``listing_id``; the scraped table may hold a listing twice as two equal rows,
so every report that sums or averages removes copies first. Filters come before the removal of
copies so Parquet can skip rows and the shuffle carries only matching listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LISTING_KEY = "listing_id"
CAPACITY_COLUMNS = ["accommodates", "price", "review_scores_rating"]


def distinct_listings(df: DataFrame, key: str = LISTING_KEY) -> DataFrame:
    """One row per listing."""
    return df.dropDuplicates([key])


def listing_count(df: DataFrame, key: str = LISTING_KEY) -> DataFrame:
    """``n_rows`` (stored rows, copies included) and ``n_listings`` (distinct ids)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_listings"))


def premium_condition(
    price_above: float = 5000, score: float = 10, score_col: str = "review_scores_value", price_col: str = "price"
) -> Column:
    """Strictly above the price bound and exactly the score; a null in either fails."""
    return (F.col(price_col) > F.lit(price_above)) & (F.col(score_col) == F.lit(score))


def premium(
    df: DataFrame, price_above: float = 5000, score: float = 10, score_col: str = "review_scores_value"
) -> DataFrame:
    """Distinct premium listings with all their columns."""
    return distinct_listings(df.where(premium_condition(price_above, score, score_col)))


def price_summary(df: DataFrame, col: str = "price", key: str = LISTING_KEY) -> DataFrame:
    """``min_price``, ``max_price`` and ``row_count``, the number of listings with a price.

    NaN counts above every number, as Spark orders doubles. Copies cannot change a minimum or a
    maximum, so only the count looks at distinct ids.
    """
    priced = df.where(F.col(col).isNotNull())
    return priced.agg(
        F.min(col).alias("min_price"), F.max(col).alias("max_price"), F.count_distinct(key).alias("row_count")
    )


def room_averages(
    df: DataFrame,
    scale: int | None = None,
    price_above: float = 5000,
    score: float = 10,
    score_col: str = "review_scores_value",
) -> DataFrame:
    """Mean bathrooms and bedrooms of premium listings, each skipping its own nulls.

    With ``scale`` the means are rounded half away from zero to that many decimals.
    """
    rows = premium(df.select(LISTING_KEY, "price", score_col, "bathrooms", "bedrooms"), price_above, score, score_col)
    out = rows.agg(F.avg("bathrooms").alias("avg_bathrooms"), F.avg("bedrooms").alias("avg_bedrooms"))
    if scale is None:
        return out
    return out.select(*[F.round(c, scale).alias(c) for c in out.columns])


def capacity_groups(df: DataFrame, rating_col: str = "review_scores_rating") -> DataFrame:
    """Sum of ``accommodates`` per (price, rating) over distinct listings; nulls form groups."""
    listings = distinct_listings(df.select(LISTING_KEY, "price", rating_col, "accommodates"))
    return listings.groupBy("price", rating_col).agg(F.sum("accommodates").alias("capacity"))


def cheapest_first(rating_col: str = "review_scores_rating") -> list[Column]:
    """Price ascending with a null price first, then rating descending with a null rating last."""
    return [F.col("price").asc_nulls_first(), F.col(rating_col).desc_nulls_last()]


def cheapest_best_rated(
    df: DataFrame, skip_null_price: bool = False, rating_col: str = "review_scores_rating"
) -> DataFrame:
    """The first (price, rating) group and its capacity; no row when there are no listings."""
    if skip_null_price:
        df = df.where(F.col("price").isNotNull())
    groups = capacity_groups(df, rating_col)
    return groups.orderBy(*cheapest_first(rating_col)).limit(1)


def listing_group_partials(df: DataFrame, rating_col: str = "review_scores_rating", **premium_args) -> DataFrame:
    """Per (price, rating) group of distinct listings: everything the listing report needs.

    The groups table is small (prices times ratings) and carries capacity, the number of priced
    listings and the premium sums and counts, so the price summary, the premium averages and
    the capacity of the first group can all be read from it without another scan.
    """
    is_premium = premium_condition(**premium_args)
    listings = distinct_listings(
        df.select(LISTING_KEY, "price", rating_col, "accommodates", "bathrooms", "bedrooms", premium_args.get("score_col", "review_scores_value"))
    )
    return listings.groupBy("price", rating_col).agg(
        F.sum("accommodates").alias("capacity"),
        F.count("price").alias("n_priced"),
        F.sum(F.when(is_premium, F.col("bathrooms"))).alias("premium_bathrooms_sum"),
        F.count(F.when(is_premium, F.col("bathrooms"))).alias("premium_bathrooms_n"),
        F.sum(F.when(is_premium, F.col("bedrooms"))).alias("premium_bedrooms_sum"),
        F.count(F.when(is_premium, F.col("bedrooms"))).alias("premium_bedrooms_n"),
    )


def summary_from_partials(groups: DataFrame, rating_col: str = "review_scores_rating") -> DataFrame:
    """One row: price summary, premium averages and the capacity of the first group."""
    first_key = F.struct(
        F.col("price").isNotNull(),
        F.col("price"),
        F.col(rating_col).isNull(),
        ~F.isnan(rating_col),  # Spark sorts NaN above all numbers, and so does its negation
        -F.col(rating_col),
    )
    return groups.agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("n_priced").cast("long").alias("row_count"),
        F.try_divide(F.sum("premium_bathrooms_sum"), F.sum("premium_bathrooms_n")).alias("avg_bathrooms"),
        F.try_divide(F.sum("premium_bedrooms_sum"), F.sum("premium_bedrooms_n")).alias("avg_bedrooms"),
        F.min_by("capacity", first_key).alias("capacity"),
    )


def area_prices(listings: DataFrame) -> DataFrame:
    """Listings, priced listings and exact price quartiles per area and room type.

    Areas are compared without case and outer spaces; a missing area is one of its own. Quartiles
    interpolate between neighbouring prices and are null where no listing shows a price.
    """
    rows = listings.select("listing_id", "neighbourhood", "room_type", "price").dropDuplicates(["listing_id"])
    quartiles = F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    groups = rows.groupBy(F.trim(F.lower("neighbourhood")).alias("area"), "room_type").agg(
        F.count(F.lit(1)).alias("n_listings"), F.count("price").alias("n_priced"), quartiles.alias("quartiles")
    )
    names = ["price_q1", "price_median", "price_q3"]
    return groups.select("area", "room_type", "n_listings", "n_priced", *[F.get("quartiles", F.lit(i)).alias(c) for i, c in enumerate(names)])
