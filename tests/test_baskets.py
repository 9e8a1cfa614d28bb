import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tabular_insights.functions import python_tuple_text
from tabular_insights.operators import baskets as ops
from tabular_insights.operators import sketches
from tabular_insights.sinks import read_lines_back, write_lines, write_ranked, write_scalar

T0 = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2026, 3, 2, 0, 30, tzinfo=dt.timezone.utc)
COMPOSED = "Cr\u00e8me"
DECOMPOSED = "Cre\u0300me"

# Made-up basket export rows for the tests: line 4 is delivered twice, line 7 has no purchase
# time and holds one name in two Unicode forms.
LINES = [
    (1, "ST1", T0, T0, "a,b\r"),
    (2, "ST1", T0, T0, "c ,d,e,a"),
    (3, "ST2", T1, T1, ""),
    (4, "ST2", T1, T1, '"x,y",z'),
    (4, "ST2", T1, T1, '"x,y",z'),
    (5, "ST3", T1, T1, "a,,a,"),
    (6, "ST3", T1, T1, '"q ""r""",s'),
    (7, "ST4", None, T1, f"{COMPOSED},{DECOMPOSED}"),
]
SCHEMA = "line_id long, store_code string, bought_at timestamp, received_at timestamp, line string"


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, SCHEMA)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_counts(lines):
    row = ops.basket_count(lines).first()
    assert (row.n_baskets, row.n_lines) == (7, 8)
    assert ops.distinct_product_count(lines).first().n_products == 12
    assert ops.explode_items(ops.parse_basket_lines(lines)).count() == 16


def test_frequency_counts_copies_once_and_repeats_twice(lines):
    freq = as_dict(ops.product_frequency(lines), "product", "n")
    assert freq["a"] == 4 and freq[""] == 2 and freq["z"] == 1 and freq["x,y"] == 1
    assert freq[COMPOSED] == 1 and freq[DECOMPOSED] == 1
    assert sum(freq.values()) == 16


def test_top_products_ties_by_code_point(lines):
    top = ops.top_products(lines, 3).orderBy("rank").collect()
    assert [(r["product"], r.n, r["rank"]) for r in top] == [("a", 4, 1), ("", 2, 2), (DECOMPOSED, 1, 3)]


def test_products_by_frequency_is_a_gapless_total_order(lines):
    ranked = ops.products_by_frequency(lines).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 13))
    keys = [(-r.n, r["product"].encode("utf-8")) for r in ranked]
    assert keys == sorted(keys)


def test_by_store(lines):
    per_store = {r.store_code: (r.n_baskets, r.n_products) for r in ops.distinct_products_by_store(lines).collect()}
    assert per_store == {"ST1": (2, 5), "ST2": (2, 2), "ST3": (2, 4), "ST4": (1, 2)}
    top = ops.top_products_by_store(lines, 2).where("store_code = 'ST1'").orderBy("rank").collect()
    assert [(r["product"], r.n) for r in top] == [("a", 2), ("b", 1)]


def test_daily_frequency_uses_utc_purchase_day(spark, lines):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        days = {(r.day, r["product"]): r.n for r in ops.daily_product_frequency(lines).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days[(dt.date(2026, 3, 1), "a")] == 2
    assert days[(dt.date(2026, 3, 2), "a")] == 2
    assert days[(None, COMPOSED)] == 1


def test_preview_gives_distinct_baskets(lines):
    rows = ops.preview_baskets(lines, 5).collect()
    assert len(rows) == 5 and len({r.line_id for r in rows}) == 5


def test_approximate_answers(lines):
    assert sketches.approx_distinct_product_count(lines).first().n_products_estimate == pytest.approx(12, rel=0.05)
    top = sketches.approx_top_products(lines, 2).orderBy("rank").collect()
    assert top[0]["product"] == "a"


def test_top_products_estimates_stay_in_bounds(spark, capsys):
    # Made-up skewed lines: product i appears 3000 // (i + 1) times, beside 30,000 that appear once.
    names = [f"p{i}" for i in range(200) for _ in range(3000 // (i + 1))] + [f"rare{i}" for i in range(30_000)]
    lines = spark.createDataFrame(list(enumerate(names)), "line_id long, line string").repartition(4)
    estimates = sketches.approx_top_products(lines, 5)
    rows = estimates.orderBy("rank").collect()
    assert [r["product"] for r in rows] == ["p0", "p1", "p2", "p3", "p4"]
    assert all(abs(r.n_estimate - 3000 // (i + 1)) <= 0.001 * len(names) for i, r in enumerate(rows))
    estimates.explain()
    assert "Python" not in (plan := capsys.readouterr().out) and "InArrow" not in plan
    assert sketches.approx_top_products(lines.limit(0), 5).collect() == []


def test_tuple_text(spark):
    names = ["rye loaf", "baker's", 'say "hi"', "it's \"x\"", "back\\slash"]
    df = spark.createDataFrame([(n, 3) for n in names], "name string, n long")
    got = [r.t for r in df.select(python_tuple_text(F.col("name"), F.col("n")).alias("t")).collect()]
    assert got == ["('rye loaf', 3)", '("baker\'s", 3)', "('say \"hi\"', 3)", "('it\\'s \"x\"', 3)", "('back\\\\slash', 3)"]


def test_text_sinks(spark, lines, out_dir):
    products = os.path.join(out_dir, "products")
    write_lines(ops.distinct_products(lines), "product", products)
    back = [r.value for r in read_lines_back(spark, products).collect()]
    assert sorted(back) == sorted(r["product"] for r in ops.distinct_products(lines).collect())

    count = os.path.join(out_dir, "count")
    write_scalar(ops.distinct_product_count(lines), "n_products", count)
    assert [(r.line_no, r.value) for r in read_lines_back(spark, count, numbered=True).collect()] == [(1, "Count:"), (2, "12")]
    with pytest.raises(Exception):
        write_scalar(ops.distinct_product_count(lines), "n_products", count)
    assert [r.value for r in read_lines_back(spark, count).collect()] == ["Count:", "12"]

    top = os.path.join(out_dir, "top")
    write_ranked(ops.top_products(lines, 3), "product", "n", [F.col("rank")], top)
    write_ranked(ops.top_products(lines, 3), "product", "n", [F.col("rank")], top)
    assert [r.value for r in read_lines_back(spark, top, numbered=True).collect()] == ["('a', 4)", "('', 2)", f"('{DECOMPOSED}', 1)"]


def test_basket_report_rerun_replaces_lists_and_keeps_the_count(spark, lines, out_dir):
    from tabular_insights.plans.basket_report import BasketOutputs, basket_report

    outputs = BasketOutputs.under(out_dir)
    top = basket_report(lines, outputs, k=2).collect()
    assert [(r["product"], r.n) for r in top] == [("a", 4), ("", 2)]
    assert [r.value for r in read_lines_back(spark, outputs.count).collect()] == ["Count:", "12"]
    fewer = lines.where("line_id <> 5")
    with pytest.raises(Exception):
        basket_report(fewer, outputs, k=2)
    assert [r.value for r in read_lines_back(spark, outputs.top, numbered=True).collect()] == ["('a', 2)", f"('{DECOMPOSED}', 1)"]
    assert "" not in [r.value for r in read_lines_back(spark, outputs.products).collect()]
    assert [r.value for r in read_lines_back(spark, outputs.count).collect()] == ["Count:", "12"]


def test_late_line_report(spark, lines):
    report = {r.store_code: (r.n_baskets, r.n_late, r.late_share, r.max_delay_hours) for r in ops.late_line_report(lines).collect()}
    assert report["ST1"] == (2, 0, 0.0, 0.0)
    assert report["ST4"] == (1, 0, 0.0, None)
    # Made-up late line: paid on 1 March, received three days later.
    late = spark.createDataFrame([(9, "ST9", T0, T0 + dt.timedelta(days=3), "x")], SCHEMA)
    assert ops.late_line_report(late).first().asDict() == {
        "store_code": "ST9", "n_baskets": 1, "n_late": 1, "late_share": 1.0, "max_delay_hours": 72.0
    }
