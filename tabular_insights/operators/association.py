"""What is bought together: association rules between products, and suggestions from them."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tabular_insights.config import reliable_checkpoint
from tabular_insights.sources.baskets import distinct_baskets, parsed_items


def product_sets(lines: DataFrame) -> DataFrame:
    """``line_id`` and ``products``, each distinct product once, of every line, copies included."""
    return parsed_items(lines).select("line_id", F.array_distinct("items").alias("products"))


def basket_sets(lines: DataFrame) -> DataFrame:
    """``line_id`` and ``products``, each distinct product once, of every distinct basket."""
    return product_sets(distinct_baskets(lines))


def _held_bits(baskets: pa.ListArray, wanted: pa.Array) -> np.ndarray:
    """One row of packed bits per product of ``wanted``: which of ``baskets`` hold it."""
    products = pc.index_in(baskets.flatten(), wanted)
    held = products.is_valid()
    grid = np.zeros((len(wanted), len(baskets)), dtype=bool)
    grid[products.filter(held).to_numpy(), pc.list_parent_indices(baskets).filter(held).to_numpy()] = True
    return np.packbits(grid, axis=1)


def _bitmaps(baskets: DataFrame, names: list[str]) -> DataFrame:
    """One row for every batch of baskets: ``bits``, with a row of bits per product of ``names`` that tells
    which baskets hold it, and every other column of theirs as a list."""
    wanted = pa.array(names, pa.string())
    others = [field for field in baskets.schema if field.name != "products"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = {field.name: pa.ListArray.from_arrays([0, len(batch)], batch[field.name]) for field in others}
            yield pa.record_batch(lists | {"bits": pa.array([_held_bits(batch["products"], wanted).tobytes()], pa.binary())})

    return baskets.mapInArrow(pack, StructType([StructField(f.name, ArrayType(f.dataType)) for f in others]).add("bits", "binary"))


class PackedBaskets(NamedTuple):
    """Baskets, one per line, by those of their products that many of them hold; the others are left out.

    ``counts`` tells how many of all ``total`` baskets hold each product, in the order of their names,
    and ``batches`` has the ``_bitmaps`` of these products, in a few bytes per basket.
    """

    total: int
    counts: dict[str, int]
    batches: DataFrame


def _pack(held: DataFrame, min_support: float) -> PackedBaskets:
    """``held`` baskets with the products that at least this share of them holds, packed whenever they are read.

    There are at most as many such products as a basket has on average, divided by ``min_support``.
    They pass through the driver.
    """
    total = held.count()
    products = held.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    counts = dict(sorted(map(tuple, products.where(F.col("n") >= _least(min_support, total)).collect())))
    return PackedBaskets(total, counts, _bitmaps(held, list(counts)))


def pack_baskets(baskets: DataFrame, min_support: float = 0.01) -> PackedBaskets:
    """``basket_sets`` as needed for rules of at least this support and for suggestions by them.

    Baskets are read and parsed once for both.
    """
    held = baskets.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        packed = _pack(held, min_support)
        return packed._replace(batches=reliable_checkpoint(packed.batches))
    finally:
        held.unpersist()


def _least(min_support: float, total: int) -> int:
    """The fewest baskets with this support, in whole numbers, so that rounding loses no set at the bound."""
    return max(1, ceil(Fraction(str(min_support)) * total))


def _count_sets(bitmaps: DataFrame, n_products: int, sets: np.ndarray, min_count: int) -> dict[tuple[int, ...], int]:
    """How many baskets hold each of ``sets``, one row of product numbers each, if at least ``min_count`` do."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sets), dtype=np.int64)
        for batch in batches:
            for bits in batch["bits"].to_pylist():
                grid = np.frombuffer(bits, np.uint8).reshape(n_products, -1)
                for first in range(0, len(sets), 1000):
                    some = sets[first : first + 1000]
                    both = grid[some[:, 0]]
                    for column in some.T[1:]:
                        both &= grid[column]
                    total[first : first + 1000] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(total)
        yield pa.record_batch({"number": pa.array(found), "n": pa.array(total[found])})

    counts = bitmaps.mapInArrow(count, "number bigint, n bigint").groupBy("number").agg(F.sum("n").alias("n"))
    return {tuple(sets[r["number"]].tolist()): r["n"] for r in counts.where(F.col("n") >= min_count).collect()}


def _wider_sets(sets: dict[tuple[int, ...], int]) -> np.ndarray:
    """Sets of one product more whose every part of the old size is in ``sets``."""
    ends: dict[tuple[int, ...], list[int]] = {}
    for own in sorted(sets):
        ends.setdefault(own[:-1], []).append(own[-1])
    wider = [(*start, a, b) for start, last in ends.items() for a, b in combinations(last, 2)]
    return np.array([w for w in wider if all(part in sets for part in combinations(w, len(w) - 1))], dtype=np.int64)


def frequent_sets(baskets: PackedBaskets, min_count: int) -> dict[tuple[str, ...], int]:
    """Every set of products that at least ``min_count`` baskets hold, of any size and sorted, and how many do.

    Sets grow by one product at a time. A candidate is counted by a few operations per batch of
    baskets. The frequent sets pass through the driver; how many there are depends on the share
    asked for, not on the number of baskets.
    """
    names = list(baskets.counts)
    level = {(i,): n for i, n in enumerate(baskets.counts.values()) if n >= min_count}
    found = dict(level)
    bitmaps = baskets.batches.select("bits").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while len(sets := _wider_sets(level)):
            level = _count_sets(bitmaps, len(names), sets, min_count)
            found |= level
    finally:
        bitmaps.unpersist()
    return {tuple(names[i] for i in own): n for own, n in found.items()}


def association_rules(baskets: DataFrame | PackedBaskets, min_support: float = 0.01, min_confidence: float = 0.3) -> DataFrame:
    """Rules "who buys all of ``antecedent`` also buys ``consequent``" over ``basket_sets``, packed or not.

    ``n_baskets`` hold all of a rule's products; ``support`` is their share of all baskets, empty
    ones included, ``confidence`` their share of those with the antecedent, and ``lift`` that
    divided by the share of all baskets with the consequent. Rules at a bound are kept.
    """
    if not isinstance(baskets, PackedBaskets):
        held = baskets.select("products").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return association_rules(_pack(held, min_support), min_support, min_confidence)
        finally:
            held.unpersist()
    total = baskets.total
    found = frequent_sets(baskets, _least(min_support, total))
    rules = []
    for items, n in found.items():
        for i, consequent in enumerate(items if len(items) > 1 else ()):
            antecedent = items[:i] + items[i + 1 :]
            confidence = n / found[antecedent]
            if confidence >= min_confidence:
                rules.append((antecedent, consequent, n, n / total, confidence, confidence / (found[consequent,] / total)))
    schema = "antecedent array<string>, consequent string, n_baskets bigint, support double, confidence double, lift double"
    return baskets.batches.sparkSession.createDataFrame(rules, schema)


def suggest_products(baskets: DataFrame | PackedBaskets, rules: DataFrame) -> DataFrame:
    """``line_id``, ``suggestion`` and ``confidence``: the product that each basket most likely lacks.

    It is the consequent of the most confident rule whose antecedent the basket holds and whose
    consequent it doesn't, ties to the first in code-point order; null if there is no such rule.

    Rules are tried from the best one on, each on a whole batch of baskets at once, where the baskets
    lie. Packed baskets, whose products must include those of the rules, are not shuffled at all. Of
    others, only ``line_id`` and the number of its best rule are, so that lines delivered twice give
    one row. The rules pass through the driver, as the frequent sets do that they come from.
    """
    ranked = rules.select("antecedent", "consequent", "confidence").coalesce(1)
    ranked = ranked.sortWithinPartitions(F.desc("confidence"), "consequent").collect()
    packed = isinstance(baskets, PackedBaskets)
    names = list(baskets.counts) if packed else sorted({product for r in ranked for product in (*r.antecedent, r.consequent)})
    batches = baskets.batches if packed else _bitmaps(baskets.select("line_id", "products"), names)
    number = {name: i for i, name in enumerate(names)}
    numbered = [([number[product] for product in r.antecedent], number[r.consequent]) for r in ranked]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for line_ids, bits in zip(batch["line_id"], batch["bits"]):
                n = len(line_ids)
                grid = np.frombuffer(bits.as_buffer(), np.uint8).reshape(len(names), -(-n // 8))
                best = np.full(n, len(numbered), dtype=np.int32)
                without = np.packbits(np.ones(n, dtype=bool))
                for rule, (antecedent, consequent) in enumerate(numbered):
                    fits = np.bitwise_and.reduce(grid[antecedent]) & ~grid[consequent] & without
                    if fits.any():
                        best[np.unpackbits(fits, count=n).view(bool)] = rule
                        without ^= fits
                yield pa.record_batch({"line_id": line_ids.values, "rule": pa.array(best)})

    line_id = StructField("line_id", batches.schema["line_id"].dataType.elementType)
    best = batches.select("line_id", "bits").mapInArrow(choose, StructType([line_id]).add("rule", "integer"))
    if not packed:
        best = best.groupBy("line_id").agg(F.min("rule").alias("rule"))
    offers = [(rule, r.consequent, r.confidence) for rule, r in enumerate(ranked)]
    offers = rules.sparkSession.createDataFrame(offers, "rule int, suggestion string, confidence double")
    return best.join(F.broadcast(offers), "rule", "left").select("line_id", "suggestion", "confidence")
