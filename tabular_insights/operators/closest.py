"""Which known samples are closest to new ones, exactly and without comparing all pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.config import reliable_checkpoint
from tabular_insights.sources.samples import MEASURES

#: Each measure is cut into at most so many ranges, which bounds the number of cells.
MAX_RANGES = 16
#: Wanted known samples per cell.
CELL_ROWS = 32
#: Distances that differ by no more than this count as equal.
TOLERANCE = 1e-9


def _finite(columns: list[str]) -> Column:
    return reduce(and_, [F.col(c).isNotNull() & (F.abs(c) < float("inf")) for c in columns])


def _box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distance from every point to every box."""
    total = np.zeros((len(points), len(low)))
    for x, a, b in zip(points.T, low.T, high.T):
        total += np.maximum(np.maximum(a - x[:, None], x[:, None] - b), 0.0) ** 2
    return np.sqrt(total)


def closest_known(known: DataFrame, new: DataFrame, features: list[str] = MEASURES, label: str = "label", key: str = "sample_id") -> DataFrame:
    """``key``, ``distance`` and ``labels``: how close the closest known sample is, and what it is.

    Distances are Euclidean over the unscaled ``features``. ``labels`` has the labels of all known
    samples at that distance, in code-point order. Both are null for new samples with a missing or
    infinite measure, and if nothing is known. ``key`` is unique in ``new``.

    Known samples are put into cells, by ranges of each measure that hold equally many. A new sample
    is compared with the cell nearest to it first; the distance found there tells which other
    cells may hold a closer one. Samples with equal measures are looked up once.
    """
    known = reliable_checkpoint(known.where(_finite(features)).select(*[F.col(c).alias(f"known_{c}") for c in features], F.col(label).alias("label")).distinct())
    ranges = int(np.clip((known.count() / CELL_ROWS) ** (1 / len(features)), 1, MAX_RANGES))
    own = [f"known_{c}" for c in features]
    cuts = known.approxQuantile(own, [i / ranges for i in range(1, ranges)], 0.01) if ranges > 1 else [[]] * len(own)
    cell = F.lit(0)
    for c, at in zip(own, cuts):
        cell = cell * ranges + reduce(add, [(F.col(c) > v).cast("int") for v in at], F.lit(0))
    known = known.withColumn("cell", cell)
    boxes = known.groupBy("cell").agg(F.array(*[F.min(c) for c in own]).alias("low"), F.array(*[F.max(c) for c in own]).alias("high")).collect()
    if not boxes:
        return new.select(key, F.lit(None).cast("double").alias("distance"), F.lit(None).cast("array<string>").alias("labels"))
    cells, low, high = (np.array([r[c] for r in boxes]) for c in ("cell", "low", "high"))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each point with the cells to look at: the nearest, or all that reach ``within``."""
        for batch in batches:
            step = max(1, 1_000_000 // len(cells))
            for part in (batch.slice(i, step) for i in range(0, len(batch), step)):
                gaps = _box_distances(np.column_stack([part[c].to_numpy() for c in features]), low, high)
                if "within" in part.schema.names:
                    # Rounding must not hide a cell that only just reaches.
                    limit = part["within"].to_numpy()[:, None] * (1 + 1e-12) + 2 * TOLERANCE
                    point, found = np.nonzero(gaps <= limit)
                else:
                    point, found = np.arange(len(part)), gaps.argmin(axis=1)
                yield part.take(pa.array(point)).append_column("cell", pa.array(cells[found], pa.int32()))

    measures = ", ".join(f"{c} double" for c in features)
    distance = F.sqrt(reduce(add, [(F.col(c) - F.col(k)) * (F.col(c) - F.col(k)) for c, k in zip(features, own)]))
    points = new.where(_finite(features)).select(*[F.col(c).cast("double") for c in features]).distinct()
    first = points.mapInArrow(near, f"{measures}, cell int").join(known, "cell").groupBy(*features).agg(F.min(distance).alias("within"))
    pairs = first.mapInArrow(near, f"{measures}, within double, cell int").join(known, "cell").withColumn("distance", distance)
    # One row per label is left of each point before its labels are put together.
    by_label = pairs.where(F.col("distance") <= F.col("within") + TOLERANCE).groupBy(*features, "label").agg(F.min("distance").alias("distance"))
    found = by_label.groupBy(*features).agg(F.min("distance").alias("distance"), F.collect_list(F.struct("distance", "label")).alias("near"))
    closest = F.filter("near", lambda x: x["distance"] <= F.col("distance") + TOLERANCE)
    found = found.select(*features, "distance", F.array_sort(F.transform(closest, lambda x: x["label"])).alias("labels"))
    return new.select(key, *features).join(found, features, "left").select(key, "distance", "labels")
