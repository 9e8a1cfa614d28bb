"""Document quality by histogram gradient-boosted trees over statistics of the whole text.

The trees are fitted on a bounded sample of labelled documents and kept as flat arrays, so that
numpy takes a whole batch of documents down a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tabular_insights.config import reliable_checkpoint
from tabular_insights.llm.common import hashed_share
from tabular_insights.llm.text_runs import SPACE, distinct_windows, piece_hashes, text_runs

STATISTICS = (
    "log_words", "word_length", "distinct_words", "lines_per_word", "distinct_lines",
    "upper", "digits", "signs", "commas_and_stops", "sign_words",
)
_NEWLINE = np.zeros(256, dtype=bool)
_NEWLINE[[10, 13]] = True


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256)
    for first, last in ranges:
        table[first : last + 1] = 1
    return table


_UPPER, _DIGIT, _COMMA_STOP = _bytes_in((65, 90)), _bytes_in((48, 57)), _bytes_in((44, 44), (46, 46))
_SIGN = _bytes_in((33, 47), (58, 64), (91, 96), (123, 126)) - _COMMA_STOP


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; zeros for an empty text."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for run in text_runs(texts):
        starts, ends, words = piece_hashes(run.data, SPACE)
        counts = np.diff(np.searchsorted(starts, run.begins))
        distinct = np.diff(distinct_windows(words, counts, 1)[0])
        line_starts, _, lines = piece_hashes(run.data, _NEWLINE)
        n_lines = np.diff(np.searchsorted(line_starts, run.begins))
        distinct_lines = np.diff(distinct_windows(lines, n_lines, 1)[0])
        size, n = np.diff(run.begins), np.maximum(counts, 1)

        def share(table: np.ndarray) -> np.ndarray:
            return np.add.reduceat(table[run.data], run.begins[:-1]) / size

        signs = np.concatenate(([0], np.cumsum(_SIGN[run.data[ends - 1]])))[np.concatenate(([0], np.cumsum(counts)))]
        out[run.first : run.first + len(size)] = np.stack([
            np.log1p(counts), (size - counts) / n, distinct / n, n_lines / n, distinct_lines / np.maximum(n_lines, 1),
            share(_UPPER), share(_DIGIT), share(_SIGN), share(_COMMA_STOP), np.diff(signs) / n,
        ], axis=1) * (counts > 0)[:, None]
    return out


class Trees(NamedTuple):
    """Boosted trees of one depth; node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # goes right if the value is larger
    value: np.ndarray  # trees x leaves
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64) -> Trees:
    """Boost trees on the log loss, choosing splits from histograms of binned statistics."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    inner, leaves = 2**depth - 1, 2**depth
    feature, threshold = np.zeros((n_trees, inner), dtype=np.int64), np.full((n_trees, inner), np.inf)
    value = np.zeros((n_trees, leaves))
    rate_of_ones = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    total = np.full(len(y), start)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for i in range(inner):
            mine = np.flatnonzero(node == i)
            best = 1e-9
            cut = None
            for f, own in enumerate(binned[mine].T if len(mine) else []):
                g = np.cumsum(np.bincount(own, slope[mine], bins))[:-1]
                h = np.cumsum(np.bincount(own, curve[mine], bins))[:-1]
                g_all, h_all = slope[mine].sum(), curve[mine].sum()
                gain = g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
                k = int(gain[: len(edges[f])].argmax()) if len(edges[f]) else 0
                if len(edges[f]) and gain[k] > best:
                    best, cut = gain[k], (f, k)
            if cut:
                feature[t, i], threshold[t, i] = cut[0], edges[cut[0]][cut[1]]
            node[mine] = 2 * i + 1 + (x[mine, feature[t, i]] > threshold[t, i])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + 1)
        total += value[t][leaf]
    return Trees(feature, threshold, value, start)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``x`` of ``STATISTICS`` for every row of ``docs`` (doc_id, text)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_statistics(batch["text"])
            ends = pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32())
            yield pa.record_batch({"doc_id": batch["doc_id"], "x": pa.ListArray.from_arrays(ends, x.ravel())})

    return docs.select("doc_id", "text").mapInArrow(describe, docs.select("doc_id").schema.add("x", ArrayType(DoubleType())))


def score_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row of ``docs`` (doc_id, text).

    Learns from ``labels`` (doc_id, quality of 0 or 1); if there are many, from a fixed choice of
    about ``max_labelled``. Null and empty texts are scored as texts without words. Rows with
    another or no quality, or an unknown doc_id, teach nothing; without any, every score is 0.5.
    Repeated rows are each scored; other columns are ignored.
    """
    rows = reliable_checkpoint(document_statistics(docs))
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    chosen = usable.where(hashed_share(min(1.0, max_labelled / max(1, usable.count())), "doc_id"))
    sample = rows.join(chosen, "doc_id").orderBy("doc_id").select("x", "quality").toPandas()
    trees = None
    if len(sample):
        trees = fit_trees(np.stack(sample["x"].to_numpy()), sample["quality"].to_numpy(dtype=float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": trees.score(x) if trees else np.full(len(x), 0.5)})

    return rows.mapInArrow(score, docs.select("doc_id").schema.add("score", "double"))
