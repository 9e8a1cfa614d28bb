"""The frontier of listings against a comparison of all pairs."""

import random

from tabular_insights.operators.best_value import best_value

SCHEMA = "listing_id bigint, neighbourhood string, room_type string, price double, accommodates double, review_scores_rating double"


def beats(a, b):
    better = (a[3] <= b[3], a[4] >= b[4], a[5] >= b[5])
    return all(better) and a[3:] != b[3:]


def expected(rows):
    rows = {r for r in rows if all(v is not None and v == v for v in r[3:])}
    area = {r: None if r[1] is None else r[1].lower().strip(" ") for r in rows}
    return {a[0] for a in rows if not any(area[a] == area[b] and a[2] == b[2] and beats(b, a) for b in rows)}


def test_random_offers_with_many_ties(spark):
    draw = random.Random(5)
    rows = [
        (i, draw.choice(["Old Town", " old town", "OLD TOWN ", None, ""]), draw.choice("ab"), *[float(draw.randint(1, top)) for top in (30, 8, 12)])
        for i in range(1500)
    ]
    found = best_value(spark.createDataFrame(rows + rows[:300], SCHEMA).repartition(7)).collect()
    assert sorted(r.listing_id for r in found) == sorted(expected(rows))
    own = {r[0]: r[3:] for r in rows}
    assert all((r.price, r.accommodates, r.review_scores_rating) == own[r.listing_id] for r in found)


def test_odd_offers(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, "x", "a", 10.0, 2.0, 5.0), (2, "X ", "a", 10.0, 2.0, 5.0), (3, "x", "a", 10.0, 2.0, 4.0), (4, "x", "a", nan, 9.0, 9.0),
        (5, "x", "a", 1.0, None, 9.0), (6, "x", "a", inf, 3.0, 1.0), (7, None, "a", 99.0, 1.0, 1.0), (8, "x", "b", 0.0, 1.0, -inf),
        (9, "x", "b", -0.0, 1.0, -inf),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.listing_id for r in best_value(table).collect()) == [1, 2, 6, 7, 8, 9]
    assert best_value(table.limit(0)).isEmpty()


def test_everything_on_the_frontier(spark):
    """One group whose offers are all worth choosing."""
    rows = [(i, "x", "a", float(i), float(i % 50), float(i)) for i in range(30_000)]
    assert best_value(spark.createDataFrame(rows, SCHEMA)).count() == 30_000
