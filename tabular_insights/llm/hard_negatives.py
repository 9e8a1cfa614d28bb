"""Mine hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Every block of rows keeps one list per component, sorted by it. An anchor reads each list from
the end that its own component favours, all lists equally far, and scores every row that it meets
exactly. No row that it hasn't met can score more than the last values read would together. The
anchor stops once this threshold falls below the last score that each of its windows still takes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabular_insights.config import reliable_checkpoint
from tabular_insights.llm.vectors import BLOCK_ROWS, matrix

#: How far the lists are read first; each further turn reads four times as far.
FIRST_DEPTH = 16
_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class SortedLists:
    """The integer vectors ``x`` of a block, and its rows in the order of each component."""

    def __init__(self, x: np.ndarray):
        self.x = x
        self.order = np.argsort(x, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(x.T, self.order, axis=1)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window, the ``k`` allowed rows with the highest scores from its low to its high end.

        Gives rows and scores, highest first, ties to the earlier row.
        """
        n = len(self.x)
        falling = anchor < 0
        met, scores = np.zeros(n, dtype=bool), np.zeros(n, dtype=np.int64)
        read, depth = 0, min(FIRST_DEPTH, n)
        while True:
            fresh = np.zeros(n, dtype=bool)
            fresh[self.order[falling, read:depth]] = True
            fresh[self.order[~falling, n - depth : n - read]] = True
            fresh = np.flatnonzero(fresh & ~met)
            met[fresh] = True
            scores[fresh] = self.x[fresh] @ anchor
            ends = np.where(falling, self.values[:, depth - 1], self.values[:, n - depth])
            done, threshold = bool(met.all()), int(ends @ anchor)
            rows = np.flatnonzero(met & allowed)
            top = scores[rows].max(initial=_LOWEST)
            if done or all(threshold < min(top, high) for _, high in windows):
                rows = rows[np.argsort(-scores[rows], kind="stable")]
                found = [self._window(rows, -scores[rows], low, high, k) for low, high in windows]
                if done or all(threshold < (own[1][-1] if len(own[1]) == k else low) for own, (low, _) in zip(found, windows)):
                    return found
            read, depth = depth, min(4 * depth, n)

    @staticmethod
    def _window(rows: np.ndarray, rising: np.ndarray, low: int, high: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        first = np.searchsorted(rising, -high)
        last = min(first + k, np.searchsorted(rising, -low, side="right"))
        return rows[first:last], -rising[first:last]


def labelled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` (each component x as floor(scale * x)) of usable rows.

    Left out are rows with a null vec_id, label or vector, an empty vector, a null or non-finite
    component, or another length than most. Of rows that repeat a vec_id, the smallest counts.
    """
    rows = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    length = rows.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    rows = rows.where(F.size("embedding") == F.lit(length)).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    whole = F.transform("row.embedding", lambda x: F.floor(x.cast("double") * scale))
    return rows.select("vec_id", "row.label", whole.alias("embedding"))


def _block(blocks: int, seed: int):
    return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(blocks)).cast("int")


def _search(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Each anchor's best rows of its own or of other labels, from every block of ``rows``.

    ``anchors`` has an array ``windows`` of structs (low, high). Returns anchor_id, low, high,
    vec_id and score.
    """
    n_rows, n_anchors = rows.count(), anchors.count()
    blocks, groups = 1 + n_rows // BLOCK_ROWS, 1 + n_anchors // BLOCK_ROWS
    anchors = anchors.select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("own_label"), F.col("embedding").alias("anchor"), "windows",
        _block(groups, 1).alias("anchors"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("to_block"),
    )
    rows = rows.withColumn("block", _block(blocks, 2)).withColumn("to_anchors", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def solve(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 5]
        if len(asked) and len(held):
            order = np.argsort(held["vec_id"].to_numpy())
            ids, labels = held["vec_id"].to_numpy()[order], held["label"].to_numpy()[order]
            x, questions = matrix(held["embedding"])[order], matrix(asked["anchor"])
            if np.abs(questions).astype(float).sum(axis=1).max() * np.abs(x).astype(float).max() < 2**53:
                x, questions = x.astype(float), questions.astype(float)  # exact up to here, and faster
            lists = SortedLists(x)
            for own, label, anchor, windows in zip(*(asked[c].to_pylist() for c in ("anchor_id", "own_label")), questions, asked["windows"].to_pylist()):
                allowed = (labels == label) & (ids != own) if same_label else labels != label
                ends = [(w["low"], w["high"]) for w in windows]
                for (low, high), (best, scores) in zip(ends, lists.best(anchor, allowed, ends, k)):
                    found.append((*(np.full(len(best), v) for v in (own, low, high)), ids[best], scores))
        return pa.table({n: np.concatenate(c) for n, c in zip(("anchor_id", "low", "high", "vec_id", "score"), zip(*found))})

    return anchors.groupBy("anchors", "to_block").cogroup(rows.groupBy("to_anchors", "block")).applyInArrow(
        solve, "anchor_id bigint, low bigint, high bigint, vec_id bigint, score bigint"
    )


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor, n_positives: int = 5, n_negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """The best rows of other labels within a window below each positive of each anchor.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on them. A score is
    the inner product with the anchor, of components x as floor(scale * x). Positives are the
    ``n_positives`` highest-scoring other rows of the anchor's label. A negative must score
    ``window`` per cent of its positive, ends included, which nothing does for a negative one.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score, ties to
    the smaller vec_id. Rows that ``labelled_vectors`` leaves out take no part.
    """
    rows = reliable_checkpoint(labelled_vectors(vectors, scale))
    anchors = rows.where(is_anchor)
    everything = F.array(F.struct(F.lit(_LOWEST + 1).alias("low"), F.lit(_HIGHEST).alias("high")))
    positives = _ranked(_search(anchors.withColumn("windows", everything), rows, n_positives, same_label=True), ["anchor_id"], n_positives)
    low, high = (F.lit(share).cast("decimal(20,0)") * F.col("score") / 100 for share in window)
    positives = reliable_checkpoint(positives.where("score >= 0").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.ceil(low).cast("bigint").alias("low"), F.floor(high).cast("bigint").alias("high"),
    ))
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(F.struct("low", "high")).alias("windows"))
    keys = ["anchor_id", "low", "high"]
    negatives = _ranked(_search(anchors.join(windows, "vec_id"), rows, n_negatives, same_label=False), keys, n_negatives)
    return positives.join(negatives, keys).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
