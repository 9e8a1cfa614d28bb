"""What each amenity adds to a listing's price, other things being equal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.config import reliable_checkpoint
from tabular_insights.operators.price_model import SIZES, priced_listings

_SUMS = "area string, n bigint, sums binary, squares binary"


def _terms(batch: pa.RecordBatch, room_types: list, amenities: list) -> np.ndarray:
    """One row per listing: sizes, missing sizes, room types, a missing list, amenities and the log price."""
    sizes = np.column_stack([batch[c].to_numpy(zero_copy_only=False).astype(float) for c in SIZES])
    missing = np.column_stack([batch[c].is_null().to_numpy(zero_copy_only=False) for c in SIZES])
    room = pc.index_in(batch["room_type"], value_set=pa.array(room_types, pa.string())).to_numpy()
    has = np.zeros((len(batch), len(amenities)))
    lists = batch["amenities"]
    own = np.repeat(np.arange(len(batch)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    has[own, pc.index_in(lists.flatten(), value_set=pa.array(amenities, pa.string())).to_numpy()] = 1.0
    no_list = lists.is_null().to_numpy(zero_copy_only=False)[:, None]
    return np.hstack([np.where(missing, 0.0, sizes), missing, room[:, None] == np.arange(len(room_types)), no_list, has, batch["log_price"].to_numpy()[:, None]])


def _squares_within_areas(rows: DataFrame, room_types: list, amenities: list) -> np.ndarray:
    """Sums of products of all terms, each counted from its mean in the listing's area."""
    k = len(SIZES) * 2 + len(room_types) + len(amenities) + 2

    def by_area(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of each area in each batch, and in the end the products of all rows of the task."""
        squares = np.zeros((k, k))
        for batch in batches:
            x = _terms(batch, room_types, amenities)
            squares += x.T @ x
            areas = batch["area"].dictionary_encode(null_encoding="encode")
            codes, names = areas.indices.to_numpy(), areas.dictionary
            sums = np.zeros((len(names), k))
            np.add.at(sums, codes, x)
            counts = np.bincount(codes, minlength=len(names))
            yield pa.record_batch([names, pa.array(counts, pa.int64()), pa.array([s.tobytes() for s in sums], pa.binary()), pa.nulls(len(names), pa.binary())], ["area", "n", "sums", "squares"])
        yield pa.record_batch([pa.nulls(1, pa.string()), pa.array([0], pa.int64()), pa.array([np.zeros(k).tobytes()], pa.binary()), pa.array([squares.tobytes()], pa.binary())], ["area", "n", "sums", "squares"])

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Products less what the areas' means account for. An area's rows come one after another."""
        total, area, n, sums, empty = np.zeros((k, k)), None, 0, np.zeros(k), True
        for batch in batches:
            empty = False
            for own, count, part, squares in zip(*[batch[c].to_pylist() for c in ("area", "n", "sums", "squares")]):
                if own != area:
                    total -= np.outer(sums, sums) / max(1, n)
                    area, n, sums = own, 0, np.zeros(k)
                n, sums = n + count, sums + np.frombuffer(part)
                if squares is not None:
                    total += np.frombuffer(squares).reshape(k, k)
        if not empty:
            yield pa.record_batch([pa.array([(total - np.outer(sums, sums) / max(1, n)).tobytes()], pa.binary())], ["squares"])

    parts = rows.mapInArrow(by_area, _SUMS).repartition("area").sortWithinPartitions("area").mapInArrow(centre, "squares binary")
    return sum((np.frombuffer(r["squares"]).reshape(k, k) for r in parts.collect()), np.zeros((k, k)))


def solve_effects(squares: np.ndarray) -> np.ndarray:
    """Least-squares effects of all terms on the last one; NaN where equally good fits differ."""
    scale = np.sqrt(np.maximum(np.diag(squares)[:-1], 0.0))
    varies = scale > 1e-6
    scale = np.where(varies, scale, 1.0)
    alike = np.where(np.outer(varies, varies), squares[:-1, :-1] / np.outer(scale, scale), 0.0)
    values, vectors = np.linalg.eigh(alike)
    free = values < 1e-10 * len(scale)
    known = vectors[:, ~free]
    effects = known @ ((known.T @ (squares[:-1, -1] / scale)) / values[~free]) / scale
    return np.where(np.linalg.norm(vectors[:, free], axis=1) < 1e-5, effects, np.nan)


def amenity_effects(listings: DataFrame) -> DataFrame:
    """``amenity``, ``n_listings`` and ``price_factor``: how many times as much a listing with it costs.

    The log price is fitted by ordinary least squares to size, room type, area and all amenities
    together, over distinct listings with a price above zero. A missing size or list of amenities has an
    effect of its own. The factor is null where the data can't tell it, such as for an
    amenity that every listing has.

    Areas may be many: their effects are taken out of the sums. Amenities and room types are taken to be
    lists that a person can read; the driver solves one system with a row for each.
    """
    spark = listings.sparkSession
    fitted = priced_listings(listings, "amenities").where("price > 0")
    fitted = reliable_checkpoint(fitted.withColumn("amenities", F.array_compact(F.array_distinct("amenities"))))
    counts = sorted(fitted.select(F.explode("amenities").alias("amenity")).groupBy("amenity").count().collect())
    room_types = [r["room_type"] for r in fitted.select("room_type").distinct().collect()]
    schema = "amenity string, n_listings bigint, price_factor double"
    if not counts:
        return spark.createDataFrame([], schema)
    # Counting from the mean keeps the sums small.
    means = fitted.agg(*[F.avg(c).alias(c) for c in SIZES], F.avg(F.log("price")).alias("log_price")).first()
    sizes = [(F.col(c) - F.lit(means[c] or 0.0)).alias(c) for c in SIZES]
    rows = fitted.select("area", "room_type", "amenities", *sizes, (F.log("price") - F.lit(means["log_price"])).alias("log_price"))
    effects = solve_effects(_squares_within_areas(rows, room_types, [name for name, _ in counts]))[-len(counts) :]
    return spark.createDataFrame([(name, n, None if np.isnan(e) else float(np.exp(e))) for (name, n), e in zip(counts, effects)], schema)
