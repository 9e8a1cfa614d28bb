"""The closest known samples against a comparison of all pairs."""

import numpy as np
import pytest

from tabular_insights.operators import closest
from tabular_insights.operators.closest import closest_known

FEATURES = ["a", "b"]
KNOWN, NEW = "a double, b double, label string", "sample_id bigint, a double, b double"


@pytest.mark.parametrize("cell_rows", [2, 10_000])
def test_clusters_ties_and_far_samples(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(closest, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(4)
    x = np.round(np.vstack([rng.normal(size=(400, 2)), rng.normal(9, 0.3, (200, 2)), np.full((50, 2), 4.0)]), 1)
    labels = [f"{'aBé'[i % 3]} " for i in range(len(x))]
    q = np.round(np.vstack([rng.normal(size=(150, 2)), rng.uniform(-40, 40, (60, 2)), x[:40], [[1e9, -1e9]], [[6.5, 6.5]] * 30]), 1)
    known = spark.createDataFrame([(*map(float, v), name) for v, name in zip(x, labels)], KNOWN)
    found = closest_known(known, spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(q)], NEW), FEATURES).collect()
    assert len(found) == len(q)
    for r in found:
        distance = np.sqrt(((x - q[r.sample_id]) ** 2).sum(axis=1))
        assert r.distance == pytest.approx(distance.min(), rel=1e-12, abs=1e-15)
        assert r.labels == sorted({labels[i] for i in np.flatnonzero(distance <= distance.min() + 1e-9)})


def test_odd_samples(spark):
    nan, inf = float("nan"), float("inf")
    new = spark.createDataFrame([(1, None, 1.0), (2, nan, 1.0), (3, 1.0, -inf), (4, -0.0, 0.0), (5, 3.0, 4.0)], NEW)
    known = spark.createDataFrame([(0.0, 0.0, "x"), (0.0, 0.0, "x"), (0.0, 0.0, "X"), (nan, 0.0, "n"), (None, 0.0, "n")], KNOWN)
    found = {r.sample_id: (r.distance, r.labels) for r in closest_known(known, new, FEATURES).collect()}
    assert found == {1: (None, None), 2: (None, None), 3: (None, None), 4: (0.0, ["X", "x"]), 5: (5.0, ["X", "x"])}
    assert {(r.distance, r.labels) for r in closest_known(known.limit(0), new, FEATURES).collect()} == {(None, None)}
    assert closest_known(known, new.limit(0), FEATURES).isEmpty()
