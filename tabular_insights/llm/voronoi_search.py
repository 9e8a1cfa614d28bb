"""Exact search for the largest inner products, by a join of Voronoi cells.

Pivots divide queries and data into cells. From each cell's radius follow bounds on every inner
product between a group of queries and a cell of data. A cell is sent to a group only if its
upper bound reaches what enough other rows are sure to score. Small groups share one copy of the
cells that they need. Each pair of such a bundle and a cell is solved on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.config import reliable_checkpoint
from tabular_insights.llm.common import hashed_share
from tabular_insights.llm.vectors import BLOCK_ROWS, best_in_blocks, best_of, matrix, usable_vectors


class Cells(NamedTuple):
    """Summary of the cells of queries or of data."""

    pivot: np.ndarray
    count: np.ndarray
    radius: np.ndarray  # largest distance of a member from the pivot

    def blocks(self, i: int) -> int:
        """In how many parts a cell is solved."""
        return max(1, -(-int(self.count[i]) // BLOCK_ROWS))


def inner_products(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Inner products of all pairs of integer vectors, exactly."""
    if np.abs(q).sum(axis=1).max() * np.abs(x).max() < 2**53:
        return (q @ x.T).astype(np.int64)
    return q.astype(np.int64) @ x.astype(np.int64).T


def nearest_pivot(x: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pivot nearest to each vector, and its distance."""
    best, distance = np.zeros(len(x), dtype=np.int32), np.full(len(x), np.inf)
    for i, pivot in enumerate(pivots):
        own = np.linalg.norm(x - pivot, axis=1)
        best, distance = np.where(own < distance, i, best), np.minimum(own, distance)
    return best.astype(np.int32), distance


def needed_cells(queries: Cells, data: Cells, k: int) -> list[tuple[int, int]]:
    """Pairs of query cell and data cell that can hold one of a query's ``k`` best rows."""
    needed = []
    norms = np.linalg.norm(data.pivot, axis=1)
    for i in np.flatnonzero(queries.count):
        middle = data.pivot @ queries.pivot[i]
        # |q.x - p.r| <= |q - p| |r| + |p| |x - r| + |q - p| |x - r| for pivots p and r.
        slack = queries.radius[i] * norms + np.linalg.norm(queries.pivot[i]) * data.radius + queries.radius[i] * data.radius
        slack = slack * (1 + 1e-9) + 1e-6
        order = np.argsort(slack - middle)
        # One row more than k, since a query may itself be among them.
        enough = np.searchsorted(np.cumsum(data.count[order]), k + 1)
        sure = (middle - slack)[order[enough]] if enough < len(order) else -np.inf
        needed += [(int(i), int(j)) for j in np.flatnonzero((data.count > 0) & (middle + slack >= sure))]
    return needed


def bundle_cells(queries: Cells) -> list[int]:
    """The bundle of each query cell: cells that fill a block together, or one larger cell."""
    bundles, current, room = [], -1, 0
    for count in queries.count:
        if current < 0 or count > room:
            current, room = current + 1, BLOCK_ROWS
        bundles.append(current)
        room -= int(count)
    return bundles


def largest_inner_products(
    vectors: DataFrame, is_query, k: int = 5, scale: int = 256, cells: int = 48, query_cells: int = 48, sample_rows: int = 20_000
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row of ``vectors`` that is a query.

    Components x of ``embedding`` count as floor(scale * x). Returns query_id, rank, vec_id and
    the integer ``score``, largest first, ties to the smaller vec_id. ``is_query`` is a condition
    on vec_id. Pivots are drawn from a sample, which affects speed only. More ``query_cells``
    give tighter bounds. Vectors that ``usable_vectors`` leaves out take no part.
    """
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    vectors = reliable_checkpoint(usable_vectors(vectors).withColumn("embedding", whole))
    share = min(1.0, sample_rows / max(1, vectors.count()))
    sample = matrix(vectors.where(hashed_share(share, "vec_id")).orderBy("vec_id").select("embedding").toArrow()["embedding"])
    if not len(sample):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    data_pivots, query_pivots = choose_pivots(sample, cells), choose_pivots(sample, query_cells)

    def divide(rows: DataFrame, pivots: np.ndarray) -> tuple[DataFrame, Cells]:
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell, distance = nearest_pivot(matrix(batch["embedding"]), pivots)
                yield batch.append_column("cell", pa.array(cell)).append_column("distance", pa.array(distance))

        rows = rows.mapInArrow(place, "vec_id bigint, embedding array<double>, cell int, distance double")
        summary = Cells(pivots, np.zeros(len(pivots), dtype=np.int64), np.zeros(len(pivots)))
        for r in rows.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect():
            summary.count[r["cell"]], summary.radius[r["cell"]] = r["n"], r["radius"]
        blocks = F.array(*[F.lit(summary.blocks(i)) for i in range(len(pivots))])[F.col("cell")]
        return rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int")), summary

    queries, query_summary = divide(vectors.where(is_query), query_pivots)
    rows, data_summary = divide(vectors, data_pivots)
    pairs = needed_cells(query_summary, data_summary, k)
    asked = _targets(spark, [(i, j, data_summary.blocks(j)) for i, j in pairs], "to_cell", "to_block")
    bundles = bundle_cells(query_summary)
    needs = sorted({(j, bundles[i], query_summary.blocks(i)) for i, j in pairs})
    sent = _targets(spark, needs, "bundle", "query_block")
    bundle = F.array(*[F.lit(b) for b in bundles])[F.col("cell")]
    queries = queries.join(asked, "cell").select(
        "vec_id", "embedding", bundle.alias("bundle"), F.col("block").alias("query_block"),
        F.col("to_cell").alias("cell"), F.col("to_block").alias("block"),
    )
    keys = ["bundle", "query_block", "cell", "block"]
    rows = rows.join(sent, "cell").select("vec_id", "embedding", *keys)
    return best_of(best_in_blocks(queries, rows, keys, k, inner_products, "bigint"), k)


def choose_pivots(sample: np.ndarray, n: int, seed: int = 7) -> np.ndarray:
    """Means of the sample's nearest rows around ``n`` different random members."""
    distinct = np.unique(sample, axis=0)
    start = distinct[np.random.default_rng(seed).permutation(len(distinct))[:n]]
    cell, _ = nearest_pivot(sample, start)
    return np.stack([sample[cell == i].mean(axis=0) for i in range(len(start))])


def _targets(spark: SparkSession, pairs: list[tuple[int, int, int]], to_cell: str, to_block: str) -> DataFrame:
    """For each cell, every block of the cells it is paired with; as many pairs as cells allow."""
    found = F.broadcast(spark.createDataFrame(pairs, f"cell int, {to_cell} int, blocks int"))
    return found.select("cell", to_cell, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(to_block))
