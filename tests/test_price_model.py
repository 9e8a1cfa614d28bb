"""Expected prices against one dense least-squares fit."""

import numpy as np
import pandas as pd
import pytest

from tabular_insights.config import read_table
from tabular_insights.operators.price_model import SIZES, estimate_prices

COLUMNS = ["listing_id", "price", *SIZES, "room_type", "neighbourhood"]


def expected(rows: pd.DataFrame) -> dict:
    """ln(price) on one column per term, area and room type included."""
    rows = rows.drop_duplicates("listing_id").replace([np.inf, -np.inf], np.nan)
    area = rows["neighbourhood"].map(lambda a: "?" if a is None or a != a else "=" + a.lower().strip(" "))
    x = np.hstack([np.ones((len(rows), 1)), rows[SIZES].fillna(0.0), rows[SIZES].isna(), pd.get_dummies(rows["room_type"]), pd.get_dummies(area)]).astype(float)
    fitted = (rows["price"] > 0).to_numpy()
    weights = np.linalg.lstsq(x[fitted], np.log(rows["price"][fitted]), rcond=None)[0]
    # A term that no fitted listing has can't be priced.
    known = (x[:, x[fitted].any(axis=0) == 0] == 0).all(axis=1)
    price = np.where(known, np.exp(x @ weights), np.nan)
    return dict(zip(rows["listing_id"], zip(rows["price"], price)))


def check(found, rows):
    assert len(found) == len(rows)
    for r in found:
        price, estimate = rows[r.listing_id]
        assert (r.price is None) == (price != price) and (r.expected_price is None) == (estimate != estimate), r
        if r.expected_price is not None:
            assert r.expected_price == pytest.approx(estimate, rel=1e-7)
        assert r.ratio == (None if None in (r.price, r.expected_price) else pytest.approx(price / estimate, rel=1e-7))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_listings(spark, data_dir, folder):
    listings = read_table(spark, f"{data_dir}/{folder}", "listings")
    check(estimate_prices(listings).collect(), expected(listings.select(COLUMNS).toPandas()))


def test_listings_unlike_any_priced_one(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, 100.0, 2.0, 1.0, 1.0, "a", "X "), (2, 150.0, 4.0, 1.0, 1.0, "b", "x"), (3, 80.0, 1.0, 1.0, 1.0, "a", None),
        (4, None, 2.0, 1.0, 1.0, "a", " x"), (5, nan, 2.0, None, 1.0, "a", "x"), (6, 0.0, 2.0, 1.0, 1.0, "c", "x"),
        (7, inf, 2.0, 1.0, 1.0, "a", "y"), (8, 90.0, 2.0, 1.0, inf, "a", "x"), (9, -5.0, 3.0, 1.0, nan, "a", ""), (1, 100.0, 2.0, 1.0, 1.0, "a", "X "),
    ]
    table = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(COLUMNS, ["bigint"] + ["double"] * 4 + ["string"] * 2)))
    check(estimate_prices(table).collect(), expected(pd.DataFrame(rows, columns=COLUMNS)))
    assert estimate_prices(table.limit(0)).isEmpty()
    assert estimate_prices(table.where("listing_id = 4")).first().expected_price is None
