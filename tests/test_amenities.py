"""Amenity effects against one dense least-squares fit."""

import numpy as np
import pandas as pd
import pytest

from tabular_insights.config import read_table
from tabular_insights.operators.amenities import amenity_effects
from tabular_insights.operators.price_model import SIZES

COLUMNS = ["listing_id", "price", *SIZES, "room_type", "neighbourhood", "amenities"]
SCHEMA = ", ".join(f"{c} {t}" for c, t in zip(COLUMNS, ["bigint"] + ["double"] * 4 + ["string"] * 2 + ["array<string>"]))


def expected(rows: pd.DataFrame) -> dict:
    rows = rows.drop_duplicates("listing_id").replace([np.inf, -np.inf], np.nan)
    rows = rows[rows["price"] > 0]
    area = rows["neighbourhood"].map(lambda a: "?" if a is None or a != a else "=" + a.lower().strip(" "))
    lists = [None if a is None else {v for v in a if v is not None} for a in rows["amenities"]]
    names = sorted(set().union(*[a for a in lists if a]))
    has = np.array([[a is not None and v in a for v in names] for a in lists])
    no_list = np.array([[a is None] for a in lists])
    x = np.hstack([has, no_list, np.ones((len(rows), 1)), rows[SIZES].fillna(0.0), rows[SIZES].isna(), pd.get_dummies(rows["room_type"]), pd.get_dummies(area)]).astype(float)
    weights = np.linalg.lstsq(x, np.log(rows["price"]), rcond=None)[0]
    # An effect can be told if it is a combination of what the rows show.
    rank = np.linalg.matrix_rank(x)
    told = [np.linalg.matrix_rank(np.vstack([x, np.eye(x.shape[1])[i]])) == rank for i in range(len(names))]
    return {v: (int(has[:, i].sum()), np.exp(weights[i]) if told[i] else None) for i, v in enumerate(names)}


def check(spark, table):
    found = {r.amenity: (r.n_listings, r.price_factor) for r in amenity_effects(table).collect()}
    wanted = expected(table.select(COLUMNS).toPandas())
    assert found.keys() == wanted.keys()
    for name, (n, factor) in wanted.items():
        assert found[name] == (n, None if factor is None else pytest.approx(factor, rel=1e-7)), name
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_listings(spark, data_dir, folder):
    assert len(check(spark, read_table(spark, f"{data_dir}/{folder}", "listings"))) == 30


def test_effects_that_cannot_be_told(spark):
    """Two amenities always come together, one is everywhere, and one is all that an area offers."""
    rng, nan = np.random.default_rng(8), float("nan")
    rows = []
    for i in range(80):
        own = ["all"] + ["tea", "cup"] * int(rng.integers(2)) + ["pool", "pool", None] * int(rng.integers(2)) + ["sea"] * (i % 4 == 0)
        place = ["Coast", "hill ", "HILL", None][i % 4]
        rows.append((i, float(rng.integers(20, 90)), float(rng.integers(1, 5)), nan if i % 9 == 0 else 1.0, None if i % 7 == 0 else float(rng.integers(1, 3)), "ab"[i % 3 == 0], place, own))
    rows += [rows[3], (90, None, 1.0, 1.0, 1.0, "a", "x", ["gold"]), (91, 0.0, 1.0, 1.0, 1.0, "a", "x", ["gold"])]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = check(spark, table)
    assert {name for name, (_, factor) in found.items() if factor is None} == {"all", "tea", "cup", "sea"}
    assert amenity_effects(table.where("listing_id >= 90")).isEmpty()
    assert amenity_effects(table.limit(0)).isEmpty()
