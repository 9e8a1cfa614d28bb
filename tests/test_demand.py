"""Demand forecasts against plain loops over every week."""

import datetime as dt
from collections import Counter

import pytest

from tabular_insights.config import read_table
from tabular_insights.operators.baskets import basket_products
from tabular_insights.operators.demand import forecast_demand

SCHEMA = "line_id bigint, store_code string, bought_at timestamp, received_at timestamp, line string"


def expected(lines) -> dict:
    def monday(t):
        day = t.astimezone(dt.timezone.utc).date()
        return day - dt.timedelta(days=day.weekday())

    bought = [monday(r.bought_at) for r in lines.where("bought_at is not null").select("bought_at").collect()]
    first, last = min(bought), max(bought)
    weeks = [first + dt.timedelta(weeks=i) for i in range(1, (last - first).days // 7)]
    sold = basket_products(lines.where("bought_at is not null"), keep=("store_code", "bought_at")).collect()
    n = Counter((r.store_code, r["product"], monday(r.bought_at)) for r in sold)
    series = {(s, p) for s, p, week in n if week in weeks}
    best = None
    for a in [k / 10 for k in range(1, 10)]:
        error, final = 0.0, {}
        for s, p in series:
            value = n[s, p, weeks[0]]
            for week in weeks[1:]:
                error += (n[s, p, week] - value) ** 2
                value = a * n[s, p, week] + (1 - a) * value
            final[s, p] = (last, value)
        if best is None or error < best[0]:
            best = error, final
    return best[1]


def check(lines):
    found = {(r.store_code, r["product"]): (r.week, r.forecast) for r in forecast_demand(lines).collect()}
    wanted = expected(lines)
    assert found.keys() == wanted.keys()
    for key, (week, value) in wanted.items():
        assert found[key] == (week, pytest.approx(value, rel=1e-9, abs=1e-12))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_lines(spark, data_dir, folder):
    assert check(read_table(spark, f"{data_dir}/{folder}", "basket_lines"))


def test_sales_that_rise(spark):
    """Lines at the edges of weeks, a copy, an empty line and one without a time."""
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    times = [(start + dt.timedelta(weeks=w), w * w) for w in range(1, 6)]
    rows = [(100 * w + i, "s", t, t, "tea,tea") for w, (t, n) in enumerate(times) for i in range(n)]
    edge = start + dt.timedelta(weeks=1) - dt.timedelta(microseconds=1)
    rows += [rows[-1], (1, "s", edge, edge, "milk"), (2, "s", None, edge, "tea"), (3, "s", times[-1][0] + dt.timedelta(days=7), edge, ""), (4, "t", times[2][0], edge, "tea")]
    lines = spark.createDataFrame(rows, SCHEMA)
    found = check(lines)
    assert found.keys() == {("s", "tea"), ("t", "tea")} and found["s", "tea"][1] > 40
    assert forecast_demand(lines.where("line_id = 1")).isEmpty()
    assert forecast_demand(lines.where("line_id = 2")).isEmpty()
