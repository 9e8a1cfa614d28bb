"""The Spark queries agree with DuckDB SQL over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from tabular_insights.plans import basket_queries as bq
from tabular_insights.plans import listing_queries as lq
from tabular_insights.plans import sample_queries as sq

CASES = [
    (bq.parsed_baskets, bq.PARSED_BASKETS_SQL),
    (bq.basket_text_lines, bq.BASKET_TEXT_SQL),
    (bq.count_baskets, bq.BASKET_COUNT_SQL),
    (bq.basket_items, bq.BASKET_ITEMS_SQL),
    (bq.list_distinct_products, bq.DISTINCT_PRODUCTS_SQL),
    (bq.count_distinct_products, bq.DISTINCT_PRODUCT_COUNT_SQL),
    (bq.frequency_of_products, bq.PRODUCT_FREQUENCY_SQL),
    (bq.rank_products, bq.PRODUCTS_BY_FREQUENCY_SQL),
    (bq.most_purchased, bq.TOP_PRODUCTS_SQL),
    (bq.run_basket_report, bq.BASKET_REPORT_SQL),
    (bq.most_purchased_by_store, bq.TOP_PRODUCTS_BY_STORE_SQL),
    (bq.store_product_range, bq.DISTINCT_PRODUCTS_BY_STORE_SQL),
    (bq.daily_frequency, bq.DAILY_PRODUCT_FREQUENCY_SQL),
    (bq.basket_sizes, bq.BASKET_SIZE_DISTRIBUTION_SQL),
    (bq.store_days, bq.STORE_DAILY_BASKETS_SQL),
    (bq.late_lines, bq.LATE_LINE_REPORT_SQL),
    (bq.product_spellings, bq.MERGED_SPELLINGS_SQL),
    (bq.product_list_file, bq.PRODUCT_LIST_SQL),
    (bq.product_count_file, bq.PRODUCT_COUNT_FILE_SQL),
    (bq.top_products_file, bq.TOP_PRODUCTS_FILE_SQL),
    (lq.run_listing_report, lq.LISTING_REPORT_SQL),
    (lq.all_listings, lq.READ_LISTINGS_SQL),
    (lq.count_listings, lq.LISTING_COUNT_SQL),
    (lq.listing_columns, lq.LISTING_SCHEMA_SQL),
    (lq.listing_nulls, lq.LISTING_NULL_PROFILE_SQL),
    (lq.summarise_prices, lq.PRICE_SUMMARY_SQL),
    (lq.premium_rows, lq.PREMIUM_LISTINGS_SQL),
    (lq.premium_averages, lq.PREMIUM_AVERAGES_SQL),
    (lq.premium_averages_rounded, lq.PREMIUM_AVERAGES_ROUNDED_SQL),
    (lq.capacity_per_group, lq.CAPACITY_BY_PRICE_RATING_SQL),
    (lq.cheapest_group, lq.CHEAPEST_BEST_RATED_SQL),
    (lq.cheapest_priced_group, lq.CHEAPEST_BEST_RATED_PRICED_SQL),
    (lq.price_summary_file, lq.PRICE_SUMMARY_SQL),
    (lq.premium_averages_file, lq.PREMIUM_AVERAGES_SQL),
    (lq.capacity_file, lq.CAPACITY_FILE_SQL),
    (lq.prices_by_area, lq.AREA_PRICES_SQL),
    (lq.best_offers, lq.BEST_OFFERS_SQL),
    (lq.capacity_columns, lq.SELECT_CAPACITY_COLUMNS_SQL),
    (sq.read_samples, sq.READ_SAMPLE_CSV_SQL),
    (sq.count_samples, sq.SAMPLE_COUNT_SQL),
    (sq.sample_nulls, sq.SAMPLE_NULL_PROFILE_SQL),
    (sq.samples_with_label, sq.RENAME_CLASS_SQL),
    (sq.feature_vectors, sq.ASSEMBLE_FEATURES_SQL),
    (sq.features_only, sq.ASSEMBLE_FEATURES_SQL),
    (sq.label_index, sq.INDEX_LABELS_SQL),
    (sq.keyed_split_rows, sq.KEYED_SPLIT_SQL),
    (sq.keyed_split_sizes, sq.SPLIT_SIZES_SQL),
    (sq.closest_samples, sq.CLOSEST_SAMPLES_SQL),
    (sq.sample_drift, sq.NEW_SAMPLE_DRIFT_SQL),
    (sq.new_sample_nulls, sq.NEW_SAMPLE_NULL_PROFILE_SQL),
]
TABLES = ["basket_lines", "listings", "sample_lines", "new_samples"]


def normalise(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def multiset(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, tables, query, sql):
    folder, con = tables
    got = query(spark, folder).collect()
    expected = con.execute(sql).fetchall()
    assert multiset(got) == multiset(expected)
