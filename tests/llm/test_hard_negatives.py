"""Hard-negative mining against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabular_insights.llm import hard_negatives
from tabular_insights.llm.hard_negatives import SortedLists, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, score int, block string"


def expected(x, labels, anchors, positives=5, negatives=10):
    whole = np.floor(256 * x).astype(int)
    out = set()
    for a in anchors:
        scores = whole @ whole[a]
        order = np.lexsort((np.arange(len(x)), -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:positives]:
            own = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(own[:negatives], 1)}
    return out


@pytest.mark.parametrize("block_rows", [64, 4096])
def test_agrees_with_all_pairs(spark, monkeypatch, block_rows):
    """Random vectors with many copies of one, one label for half of the rows, and rows that can't take part."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(700, 6))
    x[100:300] = x[100]
    x[0] = 0
    labels = np.where(np.arange(700) % 2, 0, rng.integers(0, 5, 700))
    labels[350] = 9  # the only one of its label
    rows = [(i, v.tolist(), int(l), 1, "x") for i, (v, l) in enumerate(zip(x, labels))]
    bad = [None, [], [None] * 6, [float("nan")] * 6, [float("-inf")] * 6, [1.0]]
    rows += [(1000 + 50 * i, v, 1, 1, "x") for i, v in enumerate(bad)] + [(2000, [9.0] * 6, None, 1, "x"), (None, [9.0] * 6, 1, 1, "x"), rows[7]]
    table = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 50 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(x, labels, range(0, 700, 50))
    assert mine_hard_negatives(table.limit(0), F.lit(True)).isEmpty()


def test_lists_are_left_early():
    """An anchor that one component dominates meets few rows before it can stop."""
    rng = np.random.default_rng(5)
    x = rng.integers(-5, 6, size=(4000, 4)).astype(float)
    x[:, 0] = rng.permutation(4000)
    lists = SortedLists(x)
    met = []
    lists.x = Counted(x, met)
    (rows, scores), = lists.best(np.array([100.0, 1, 0, -1]), np.ones(4000, dtype=bool), [(-10**9, 10**9)], 10)
    order = np.argsort(-(x @ [100.0, 1, 0, -1]), kind="stable")[:10]
    assert rows.tolist() == order.tolist() and scores.tolist() == (x[order] @ [100.0, 1, 0, -1]).tolist()
    assert sum(met) < 400


class Counted:
    """Rows that record how many of them are read."""

    def __init__(self, x, met):
        self.x, self.met = x, met

    def __len__(self):
        return len(self.x)

    def __getitem__(self, rows):
        self.met.append(len(rows))
        return self.x[rows]
