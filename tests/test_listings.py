import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabular_insights.operators import listings as ops
from tabular_insights.operators import profiling
from tabular_insights.plans.listing_queries import listing_columns
from tabular_insights.plans.listing_report import ListingOutputs, listing_report
from tabular_insights.sinks import read_csv_back

NAN = float("nan")
SCRAPED = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
# Made-up listings: ties in the cheapest group, a null price, a strict price bound, and listing 6
# stored twice.
ROWS = [
    (1, 10.0, 2.0, 1.0, 1.0, 98.0, 10.0),
    (2, 10.0, 3.0, 1.0, 1.0, 98.0, 9.0),
    (3, 10.0, 8.0, 1.0, 1.0, 90.0, 9.0),
    (4, 10.0, 7.0, 1.0, 1.0, None, None),
    (5, 5000.0, 4.0, 9.0, 9.0, 100.0, 10.0),
    (6, 6000.0, 4.0, 2.0, 2.0, 95.0, 10.0),
    (6, 6000.0, 4.0, 2.0, 2.0, 95.0, 10.0),
    (7, 10000.0, 6.0, 3.0, None, 99.0, 10.0),
    (8, 7000.0, 6.0, 9.0, 9.0, 80.0, 9.0),
    (9, None, 1.0, 1.0, 1.0, 50.0, 5.0),
]
SCHEMA = (
    "listing_id long, price double, accommodates double, bathrooms double, bedrooms double, "
    "review_scores_rating double, review_scores_value double"
)


@pytest.fixture()
def listings(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_null_profile_counts_stored_rows(spark, listings):
    row = profiling.null_counts(listings).first().asDict()
    assert row == {"listing_id": 0, "price": 1, "accommodates": 0, "bathrooms": 0, "bedrooms": 1,
                   "review_scores_rating": 1, "review_scores_value": 1}
    with_nan = spark.createDataFrame([(NAN, ""), (None, None)], "x double, `a.b` string")
    assert profiling.null_counts(with_nan).first().asDict() == {"x": 1, "a.b": 1}


def test_counts(listings):
    row = ops.listing_count(listings).first()
    assert (row.n_rows, row.n_listings) == (10, 9)


def test_price_summary_counts_priced_listings(listings):
    row = ops.price_summary(listings).first()
    assert (row.min_price, row.max_price, row.row_count) == (10.0, 10000.0, 8)


def test_nan_price_is_largest_and_premium(spark):
    df = spark.createDataFrame([(1, NAN, 1.0, 2.0, 2.0, 90.0, 10.0), (2, 20.0, 1.0, 4.0, 4.0, 90.0, 10.0)], SCHEMA)
    row = ops.price_summary(df).first()
    assert row.min_price == 20.0 and row.max_price != row.max_price
    assert ops.premium(df).count() == 1


def test_room_averages(spark, listings):
    row = ops.room_averages(listings).first()
    assert (row.avg_bathrooms, row.avg_bedrooms) == (2.5, 2.0)
    rounded = ops.room_averages(listings, scale=0).first()
    assert (rounded.avg_bathrooms, rounded.avg_bedrooms) == (3.0, 2.0)
    empty = ops.room_averages(listings.where("price < 0")).first()
    assert (empty.avg_bathrooms, empty.avg_bedrooms) == (None, None)


def test_cheapest_best_rated(listings):
    row = ops.cheapest_best_rated(listings).first()
    assert (row.price, row.review_scores_rating, row.capacity) == (None, 50.0, 1.0)
    priced = ops.cheapest_best_rated(listings, skip_null_price=True).first()
    assert (priced.price, priced.review_scores_rating, priced.capacity) == (10.0, 98.0, 5.0)
    assert ops.cheapest_best_rated(listings.where("price < 0")).count() == 0


def test_capacity_groups_keep_null_keys(listings):
    groups = {(r.price, r.review_scores_rating): r.capacity for r in ops.capacity_groups(listings).collect()}
    assert groups[(10.0, None)] == 7.0 and groups[(None, 50.0)] == 1.0 and groups[(6000.0, 95.0)] == 4.0
    assert sum(groups.values()) == sum(r[2] for r in ROWS) - 4.0


def test_listing_report_writes_three_outputs(spark, listings, out_dir):
    outputs = ListingOutputs.under(out_dir)
    row = listing_report(listings, outputs).first()
    assert (row.min_price, row.max_price, row.row_count) == (10.0, 10000.0, 8)
    assert (row.avg_bathrooms, row.avg_bedrooms, row.capacity) == (2.5, 2.0, 1.0)
    back = read_csv_back(spark, outputs.price_summary, "min_price double, max_price double, row_count long").collect()
    assert [tuple(r) for r in back] == [(10.0, 10000.0, 8)]
    assert len([f for f in os.listdir(outputs.price_summary) if f.startswith("part-")]) == 1
    with open(next(os.path.join(outputs.premium_averages, f) for f in os.listdir(outputs.premium_averages) if f.startswith("part-"))) as fh:
        assert fh.read() == "avg_bathrooms,avg_bedrooms\n2.5,2.0\n"
    capacity = read_csv_back(spark, outputs.capacity, "capacity double", header=False).collect()
    assert [r.capacity for r in capacity] == [1.0]
    listing_report(listings, outputs)
    assert [tuple(r) for r in read_csv_back(spark, outputs.price_summary, "a double, b double, c long", header=False).where("a is not null").collect()] == [(10.0, 10000.0, 8)]


def test_schema_profile_reads_no_rows(spark, listings):
    rows = profiling.describe_schema(listings).collect()
    assert [(r.position, r.name, r.type) for r in rows][:2] == [(1, "listing_id", "bigint"), (2, "price", "double")]
    arr = spark.createDataFrame([([SCRAPED.isoformat()],)], "a array<string>")
    assert profiling.describe_schema(arr).first().type == "array<string>"


def test_schema_tells_which_columns_are_required(spark, tmp_path):
    fields = [pa.field("listing_id", pa.int64(), nullable=False), pa.field("price", pa.float64())]
    pq.write_table(pa.table([[1], [2.5]], schema=pa.schema(fields)), tmp_path / "listings.parquet")
    rows = listing_columns(spark, str(tmp_path)).orderBy("position").collect()
    assert [tuple(r) for r in rows] == [(1, "listing_id", "bigint", False), (2, "price", "double", True)]
