"""Line breaks in names, NaN ratings and clock changes."""

from tabular_insights.operators.baskets import store_daily_baskets
from tabular_insights.operators.listings import cheapest_best_rated, listing_group_partials, summary_from_partials
from tabular_insights.sinks.text import read_lines_back, write_lines


def test_a_name_with_a_carriage_return_stays_one_line(spark, out_dir):
    write_lines(spark.createDataFrame([("a\rb",)], "product string"), "product", f"{out_dir}/products")
    assert [r.value for r in read_lines_back(spark, f"{out_dir}/products").collect()] == ["a\rb"]


def test_both_listing_reports_take_the_same_first_group(spark):
    rows = [(1, 10.0, float("nan"), 2.0, 1.0, 1.0, 10.0), (2, 10.0, 90.0, 5.0, 1.0, 1.0, 10.0), (3, 10.0, None, 7.0, 1.0, 1.0, 10.0)]
    names = "listing_id bigint, price double, review_scores_rating double, accommodates double, bathrooms double, bedrooms double, review_scores_value double"
    df = spark.createDataFrame(rows, names)
    assert cheapest_best_rated(df).first().capacity == 2.0
    assert summary_from_partials(listing_group_partials(df)).first().capacity == 2.0


def test_lateness_counts_hours_over_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 23.5 hours apart, over the night in which clocks go forward.
        line = spark.sql(
            "SELECT 1L AS line_id, 'ST' AS store_code, timestamp'2026-03-07 20:00:00Z' AS bought_at, timestamp'2026-03-08 19:30:00Z' AS received_at"
        )
        assert store_daily_baskets(line).first().n_late == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
