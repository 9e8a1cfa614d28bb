"""Physical plans: filters and column pruning reach the scan, top-k avoids a full sort, and the
hot paths evaluate no Python."""

import os

import pytest

from tabular_insights.config import read_table
from tabular_insights.operators import baskets, listings


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield os.path.join(data_dir, "sf0.001")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_premium_filter_is_pushed_to_parquet(spark, tables):
    text = plan(listings.room_averages(read_table(spark, tables, "listings")))
    assert "PushedFilters" in text and "GreaterThan(price,5000.0)" in text and "EqualTo(review_scores_value,10.0)" in text
    assert "ReadSchema: struct<listing_id:bigint,price:double,bathrooms:double,bedrooms:double,review_scores_value:double>" in text


def test_basket_counts_prune_columns_and_stay_in_the_jvm(spark, tables):
    text = plan(baskets.product_frequency(read_table(spark, tables, "basket_lines")))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in text
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_top_products_is_a_top_k(spark, tables):
    text = plan(baskets.top_products(read_table(spark, tables, "basket_lines")))
    assert "TakeOrderedAndProject" in text


def test_top_per_store_limits_before_the_shuffle(spark, tables):
    df = baskets.top_products_by_store(read_table(spark, tables, "basket_lines"))
    df._jdf.queryExecution().executedPlan()
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_global_rank_has_no_single_partition_window(spark, tables):
    df = baskets.products_by_frequency(read_table(spark, tables, "basket_lines"))
    text = plan(df)
    assert "SinglePartition" not in text.split("Scan ExistingRDD")[0]
    ranks = [r["rank"] for r in df.orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_parse_runs_once_and_explode_stays_in_generated_code(spark, tables):
    df = baskets.product_frequency(read_table(spark, tables, "basket_lines"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    generate = [line for line in text.splitlines() if "Generate explode" in line]
    assert generate and all("*(" in line for line in generate)
    assert text.count("transform(") == 1
    assert "size(" not in text
