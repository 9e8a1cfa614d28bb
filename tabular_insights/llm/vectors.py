"""What both vector searches share: usable vectors, bounded blocks of rows, and the best of many."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A block of rows holds about this many vectors, and a group of queries as many at most.
BLOCK_ROWS = 4096


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (array<double>) of the rows that can take part in a search.

    Left out are null ids, and vectors that are null or empty, hold a null or non-finite
    component, or have another length than most. Rows that repeat a vec_id count once, with the
    smallest vector.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    length = rows.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    return rows.where(F.size("embedding") == F.lit(length)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow list column as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def best_in_blocks(queries: DataFrame, rows: DataFrame, keys: list[str], k: int, score: Callable, kind: str) -> DataFrame:
    """The ``k`` best rows of every block for each query that was sent to it.

    ``queries`` and ``rows`` have the block's ``keys``, vec_id and embedding; ``score`` takes two
    matrices and gives the scores of all their pairs. A query never finds its own vec_id.
    """

    def solve(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, own = held["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        found = ([], [], [])
        x = matrix(held["embedding"])[order] if len(ids) else None
        q = matrix(asked["embedding"])
        for first in range(0, len(own) if len(ids) else 0, 256):
            some = own[first : first + 256]
            scores = score(q[first : first + 256], x)
            others = some[:, None] != ids[None, :]
            scores[~others] = -np.inf if scores.dtype.kind == "f" else np.iinfo(scores.dtype).min
            if len(ids) > k:
                # Of rows that tie with the k-th, the first k by vec_id are enough.
                last = np.partition(scores, -k, axis=1)[:, [-k]]
                ties = scores == last
                ties &= np.cumsum(ties, axis=1, dtype=np.int32) <= k
                others &= (scores > last) | ties | (others.sum(axis=1) <= k)[:, None]
            query, row = np.nonzero(others)
            order = np.lexsort((-scores[query, row], query))
            query, row = query[order], row[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            query, row = query[best], row[best]
            for column, values in zip(found, (some[query], ids[row], scores[query, row])):
                column.append(values)
        empty = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64 if kind == "bigint" else float)]
        return pa.table({n: np.concatenate([e, *f]).astype(e.dtype) for n, e, f in zip(("query_id", "vec_id", "score"), empty, found)})

    return queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(solve, f"query_id bigint, vec_id bigint, score {kind}")


def best_of(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors of each query over all blocks, ranked from 1; ties go to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
