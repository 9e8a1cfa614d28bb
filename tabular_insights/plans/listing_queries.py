"""Listing queries over a folder of tables: each takes ``(spark, tables_dir)`` and returns a
DataFrame. The SQL constants beside them state the same answers in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabular_insights.config import fresh_dir, read_table
from tabular_insights.operators import listings as ops
from tabular_insights.operators import profiling
from tabular_insights.operators.amenities import amenity_effects
from tabular_insights.operators.best_value import best_value
from tabular_insights.operators.price_model import estimate_prices
from tabular_insights.plans.listing_report import ListingOutputs, listing_report
from tabular_insights.plans.sql_parts import CAPACITY_CTE, DISTINCT_LISTINGS_CTE
from tabular_insights.sinks import read_csv_back, write_csv


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


LISTING_COLUMNS = [
    "listing_id", "host_id", "name", "neighbourhood", "room_type", "price", "accommodates", "bathrooms",
    "bedrooms", "review_scores_rating", "review_scores_value", "number_of_reviews", "amenities",
    "description", "last_scraped",
]


def run_listing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole listing job; returns its one-row summary."""
    outputs = ListingOutputs.under(fresh_dir(spark, "listing_report"))
    return listing_report(_listings(spark, tables_dir), outputs)


PRICE_SUMMARY_SQL = f"""WITH {DISTINCT_LISTINGS_CTE}
SELECT min(price) AS min_price, max(price) AS max_price, CAST(count(price) AS BIGINT) AS row_count FROM distinct_listings"""

PREMIUM_AVERAGES_SQL = f"""WITH {DISTINCT_LISTINGS_CTE}
SELECT avg(bathrooms) AS avg_bathrooms, avg(bedrooms) AS avg_bedrooms FROM distinct_listings
WHERE price > 5000 AND review_scores_value = 10"""

CHEAPEST_BEST_RATED_SQL = f"""WITH {CAPACITY_CTE}
SELECT price, review_scores_rating, capacity FROM capacity_groups
ORDER BY price ASC NULLS FIRST, review_scores_rating DESC NULLS LAST LIMIT 1"""

LISTING_REPORT_SQL = f"""SELECT
  (SELECT min_price FROM ({PRICE_SUMMARY_SQL})) AS min_price,
  (SELECT max_price FROM ({PRICE_SUMMARY_SQL})) AS max_price,
  (SELECT row_count FROM ({PRICE_SUMMARY_SQL})) AS row_count,
  (SELECT avg_bathrooms FROM ({PREMIUM_AVERAGES_SQL})) AS avg_bathrooms,
  (SELECT avg_bedrooms FROM ({PREMIUM_AVERAGES_SQL})) AS avg_bedrooms,
  (SELECT capacity FROM ({CHEAPEST_BEST_RATED_SQL})) AS capacity"""


def all_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with the stored schema."""
    return _listings(spark, tables_dir)


READ_LISTINGS_SQL = "SELECT * FROM listings"


def count_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and distinct listings."""
    return ops.listing_count(_listings(spark, tables_dir))


LISTING_COUNT_SQL = """SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT listing_id) AS BIGINT) AS n_listings
FROM listings"""


def listing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored schema of the listings table, without reading rows."""
    listings = _listings(spark, tables_dir)
    return profiling.describe_schema(listings, profiling.required_columns(listings))


LISTING_SCHEMA_SQL = """SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name AS name,
  CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
    WHEN 'VARCHAR[]' THEN 'array<string>' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
    ELSE lower(column_type) END AS type,
  "null" = 'YES' AS nullable
FROM (DESCRIBE listings)"""


def listing_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column over all stored rows."""
    return profiling.null_counts(_listings(spark, tables_dir))


LISTING_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}" for c in LISTING_COLUMNS
) + " FROM listings"


def summarise_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price range and the number of priced listings."""
    return ops.price_summary(_listings(spark, tables_dir))


def premium_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct premium listings with all columns."""
    return ops.premium(_listings(spark, tables_dir))


PREMIUM_LISTINGS_SQL = f"""WITH {DISTINCT_LISTINGS_CTE}
SELECT * FROM distinct_listings WHERE price > 5000 AND review_scores_value = 10"""


def premium_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean bathrooms and bedrooms of premium listings."""
    return ops.room_averages(_listings(spark, tables_dir))


def premium_averages_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The premium means rounded half away from zero."""
    return ops.room_averages(_listings(spark, tables_dir), scale=0)


PREMIUM_AVERAGES_ROUNDED_SQL = f"""SELECT CAST(round(avg_bathrooms) AS DOUBLE) AS avg_bathrooms,
  CAST(round(avg_bedrooms) AS DOUBLE) AS avg_bedrooms FROM ({PREMIUM_AVERAGES_SQL})"""


def capacity_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity per (price, rating) group."""
    return ops.capacity_groups(_listings(spark, tables_dir))


CAPACITY_BY_PRICE_RATING_SQL = f"WITH {CAPACITY_CTE} SELECT price, review_scores_rating, capacity FROM capacity_groups"


def cheapest_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity of the cheapest, then best-rated, group."""
    return ops.cheapest_best_rated(_listings(spark, tables_dir))


def cheapest_priced_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`cheapest_group`, among listings with a price."""
    return ops.cheapest_best_rated(_listings(spark, tables_dir), skip_null_price=True)


CHEAPEST_BEST_RATED_PRICED_SQL = f"""WITH {CAPACITY_CTE}
SELECT price, review_scores_rating, capacity FROM capacity_groups WHERE price IS NOT NULL
ORDER BY price ASC, review_scores_rating DESC NULLS LAST LIMIT 1"""


def price_summary_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the price summary as one CSV file with a header and read it back."""
    path = fresh_dir(spark, "price_summary")
    write_csv(ops.price_summary(_listings(spark, tables_dir)), path)
    return read_csv_back(spark, path, "min_price double, max_price double, row_count bigint")


def premium_averages_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the premium averages as one CSV file with a header and read it back."""
    path = fresh_dir(spark, "premium_averages")
    write_csv(ops.room_averages(_listings(spark, tables_dir)), path)
    return read_csv_back(spark, path, "avg_bathrooms double, avg_bedrooms double")


def capacity_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the capacity of the first group as headerless CSV and read it back."""
    path = fresh_dir(spark, "capacity")
    write_csv(ops.cheapest_best_rated(_listings(spark, tables_dir)).select("capacity"), path, header=False, single_file=False)
    return read_csv_back(spark, path, "capacity double", header=False)


CAPACITY_FILE_SQL = f"SELECT capacity FROM ({CHEAPEST_BEST_RATED_SQL})"


def show_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five stored rows."""
    return profiling.preview(_listings(spark, tables_dir), 5)


def capacity_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three columns the capacity report reads."""
    return _listings(spark, tables_dir).select(*ops.CAPACITY_COLUMNS)


SELECT_CAPACITY_COLUMNS_SQL = "SELECT accommodates, price, review_scores_rating FROM listings"


def prices_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price quartiles per area and room type, however hosts typed the area."""
    return ops.area_prices(_listings(spark, tables_dir))


AREA_PRICES_SQL = """SELECT trim(lower(neighbourhood), ' ') AS area, room_type, CAST(count(*) AS BIGINT) AS n_listings,
  CAST(count(price) AS BIGINT) AS n_priced, quantile_cont(price, 0.25) AS price_q1,
  quantile_cont(price, 0.5) AS price_median, quantile_cont(price, 0.75) AS price_q3
FROM (SELECT DISTINCT ON (listing_id) * FROM listings) GROUP BY ALL"""


def price_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each listing should cost by its size, room type and area."""
    return estimate_prices(_listings(spark, tables_dir))


def amenity_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more a listing costs with each amenity than an equal one without it."""
    return amenity_effects(_listings(spark, tables_dir))


def best_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that no other one of their area and room type beats on price, size and rating."""
    return best_value(_listings(spark, tables_dir))


BEST_OFFERS_SQL = """WITH offers AS (
  SELECT DISTINCT ON (listing_id) listing_id, trim(lower(neighbourhood), ' ') AS area, room_type, price, accommodates, review_scores_rating
  FROM listings WHERE NOT isnan(price) AND NOT isnan(accommodates) AND NOT isnan(review_scores_rating)
)
SELECT * FROM offers a WHERE NOT EXISTS (
  SELECT 1 FROM offers b
  WHERE b.area IS NOT DISTINCT FROM a.area AND b.room_type IS NOT DISTINCT FROM a.room_type
    AND b.price <= a.price AND b.accommodates >= a.accommodates AND b.review_scores_rating >= a.review_scores_rating
    AND (b.price < a.price OR b.accommodates > a.accommodates OR b.review_scores_rating > a.review_scores_rating)
)"""
