"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

Every tree halves the vectors again and again by the direction between two of them. A query
opens the leaves of all trees in one order, nearest to its side of the splits first, until they
hold a given share of all rows and enough different ones; these are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.config import reliable_checkpoint
from tabular_insights.llm.common import hashed_share
from tabular_insights.llm.vectors import BLOCK_ROWS, best_in_blocks, best_of, matrix, usable_vectors


class Forest(NamedTuple):
    """Splits of all trees; node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    direction: np.ndarray  # trees x inner nodes x dimensions
    threshold: np.ndarray  # trees x inner nodes

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        trees, inner, _ = self.direction.shape
        out = np.zeros((len(x), trees), dtype=np.int32)
        for t in range(trees):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:
                side = np.einsum("ij,ij->i", x, self.direction[t, node]) > self.threshold[t, node]
                node = 2 * node + 1 + side
            out[:, t] = node - inner
        return out

    def search_order(self, q: np.ndarray, held: np.ndarray, budget: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Trees and leaves to open for one query: the best of all trees first, until they hold the budget.

        A leaf is as good as the worst margin on the way to it, and all trees share one order.
        Whatever the budget, one tree's leaves hold more than ``k`` rows in the end, if there are
        as many: a tree has each row once, so these are ``k`` others than the query.
        """
        trees, inner, _ = self.direction.shape
        margins = self.direction @ q - self.threshold
        cost, first = np.full((trees, 1), -np.inf), 0
        while first < inner:
            own = margins[:, first : 2 * first + 1]
            cost = np.stack([np.maximum(cost, own), np.maximum(cost, -own)], axis=2).reshape(trees, -1)
            first = 2 * first + 1
        order = np.argsort(cost, axis=None, kind="stable")
        order = order[held.flat[order] > 0]
        tree, leaf = np.divmod(order, inner + 1)
        rows = held[tree, leaf]
        of_one_tree = np.cumsum(np.where(tree == np.arange(trees)[:, None], rows, 0), axis=1).max(axis=0)
        needed = 1 + np.count_nonzero((np.cumsum(rows) < budget) | (of_one_tree <= k))
        return tree[:needed], leaf[:needed]


def grow_forest(sample: np.ndarray, trees: int, depth: int, seed: int = 3) -> Forest:
    """Trees whose splits halve the sample; a node that holds one vector or none splits at random."""
    rng = np.random.default_rng(seed)
    inner = 2**depth - 1
    direction, threshold = np.zeros((trees, inner, sample.shape[1])), np.zeros((trees, inner))
    for t in range(trees):
        held = {0: np.arange(len(sample))}
        for node in range(inner):
            own = held.pop(node)
            towards = rng.normal(size=sample.shape[1])
            if len(own) > 1:
                a, b = sample[rng.choice(own, 2, replace=False)]
                towards = a - b if np.any(a != b) else towards
            direction[t, node] = towards / np.linalg.norm(towards)
            side = sample[own] @ direction[t, node]
            threshold[t, node] = np.median(side) if len(own) else 0.0
            held[2 * node + 1], held[2 * node + 2] = own[side <= threshold[t, node]], own[side > threshold[t, node]]
    return Forest(direction, threshold)


def _inner(q: np.ndarray, x: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the rows ``i`` of ``q`` and ``j`` of ``x``, added up in the same order for each pair."""
    total = np.zeros(np.broadcast_shapes(i.shape, j.shape))
    for a, b in zip(q.T, x.T):
        total += a[i] * b[j]
    return total


def cosines(q: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """Cosines of all pairs, where equal vectors tie if they are among the ``k`` best of a query.

    A matrix product rounds otherwise from place to place. So it only tells which rows of ``x`` may be
    among a query's ``k`` best, besides the query itself, and these are computed again, all in the same way.
    """
    every, other = np.ogrid[: len(q), : len(x)]
    q_norm, x_norm = np.sqrt(_inner(q, q, every, every)), np.sqrt(_inner(x, x, other, other))
    found = q @ x.T
    found /= q_norm
    found /= x_norm
    # The product errs by far less than 1e-9, unless squares leave the range of normal numbers.
    normal = min(q_norm.min(), x_norm.min()) > 1e-100 and max(q_norm.max(), x_norm.max()) < 1e100
    if normal and len(x) > k + 1:
        close = found >= np.partition(found, -k - 1, axis=1)[:, [-k - 1]] - 1e-9
        if close.mean() < 0.25:
            every, other = np.nonzero(close)
            q_norm, x_norm = q_norm[every, 0], x_norm[0, other]
    exact = _inner(q, x, every, other)
    exact /= q_norm * x_norm
    found[every, other] = exact
    return found


def nearest_by_cosine(
    vectors: DataFrame,
    is_query,
    k: int = 5,
    trees: int = 8,
    depth: int = 6,
    search_share: float = 1.5,
    sample_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest vectors found for each row of ``vectors`` (vec_id, embedding) that is a query.

    Returns query_id, rank, vec_id and the exact cosine as ``score``, largest first, ties to the
    smaller vec_id. ``is_query`` is a condition on vec_id. Leaves are opened until they hold
    ``search_share`` times all rows, counting a vector once for each tree that offers it, and are
    sure to hold ``k`` others: lower it for vectors with few directions, which need less. Splits are fitted on about ``sample_rows``
    vectors; every vector is indexed. Vectors that ``usable_vectors`` leaves out, and zero
    vectors, take no part.
    """
    vectors = reliable_checkpoint(usable_vectors(vectors).where(F.exists("embedding", lambda x: x != 0)))
    n = vectors.count()
    chosen = vectors.where(hashed_share(min(1.0, sample_rows / max(1, n)), "vec_id")).orderBy("vec_id").select("embedding")
    sample = matrix(chosen.toArrow()["embedding"])
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    forest = grow_forest(_unit(sample), trees, depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.leaves(_unit(matrix(batch["embedding"])))
            yield batch.append_column("leaf", pa.array(list(leaves), pa.list_(pa.int32())))

    schema = "vec_id bigint, embedding array<double>, leaf array<int>"
    placed = vectors.mapInArrow(place, schema).select("vec_id", "embedding", F.posexplode("leaf").alias("tree", "leaf"))
    held = np.zeros((trees, 2**depth), dtype=np.int64)
    for r in placed.groupBy("tree", "leaf").count().collect():
        held[r["tree"], r["leaf"]] = r["count"]
    # A leaf with many vectors, such as equal ones, is searched in several blocks.
    blocks = -(-held // BLOCK_ROWS)
    counts = F.array(*[F.array(*[F.lit(int(b)) for b in row]) for row in blocks])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened = [forest.search_order(q, held, search_share * n, k) for q in _unit(matrix(batch["embedding"]))]
            row = np.repeat(np.arange(len(opened)), [len(tree) for tree, _ in opened])
            tree, leaf = np.concatenate([np.zeros((2, 0), dtype=np.int64), *opened], axis=1)
            parts = blocks[tree, leaf]
            block = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            asked = batch.take(pa.array(np.repeat(row, parts)))
            for name, column in (("tree", np.repeat(tree, parts)), ("leaf", np.repeat(leaf, parts)), ("block", block)):
                asked = asked.append_column(name, pa.array(column.astype(np.int32)))
            yield asked

    queries = vectors.where(is_query).mapInArrow(route, "vec_id bigint, embedding array<double>, tree int, leaf int, block int")
    rows = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), counts[F.col("tree")][F.col("leaf")]).cast("int"))
    return best_of(best_in_blocks(queries, rows, ["tree", "leaf", "block"], k, partial(cosines, k=k), "double"), k)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)
