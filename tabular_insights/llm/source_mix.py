"""Mix documents of several sources to target weights.

Each source has a target size in words. Its documents are dealt to shards and put in line there
by a seeded hash. The mix is counted in blocks of equally many words. The Sainte-Laguë method deals
them to all sources and their shards, and last blocks are cut so that targets are met to the word. What a shard gives is taken from the front of its line, starting again at its end.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabular_insights.config import reliable_checkpoint
from tabular_insights.llm.common import WORD, whole_text

#: The mix is divided into about this many blocks for each shard.
SHARD_BLOCKS = 100
#: A shard holds about this many words, and there are about ``MAX_SHARDS`` shards at most.
SHARD_WORDS, MAX_SHARDS = 200_000, 4096


def cycled_weights(sources: list[str | None], cycle: tuple[float, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """Give the sources, by code point and with null last, the weights of the cycle in turn."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: float(cycle[i % len(cycle)]) for i, s in enumerate(ordered)}


def target_sizes(sizes: dict, weights: dict, total: float, max_repeats: float) -> dict:
    """Share ``total`` by weight; no source gets more than ``max_repeats`` times its size.

    What a source can't take goes to the others by weight, again and again.
    """
    targets: dict = {}
    open_sources = {s for s in sizes if weights.get(s, 0) > 0 and sizes[s] > 0}
    while open_sources:
        rest = total - sum(targets.values())
        per_weight = rest / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if per_weight * weights[s] > max_repeats * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(max_repeats * sizes[s]) if full else per_weight * weights[s]
        open_sources = open_sources - full if full else set()
    return {s: targets.get(s, 0.0) for s in sizes}


def sainte_lague(votes: list[float], seats: int, limits: list[int]) -> list[int]:
    """Deal seats one by one to the highest quotient votes / (2 * seats held + 1), within limits."""
    held = [0] * len(votes)
    queue = [(-v, i) for i, v in enumerate(votes) if v > 0 and limits[i] > 0]
    heapq.heapify(queue)
    for _ in range(seats):
        if not queue:
            break
        _, i = queue[0]
        held[i] += 1
        if held[i] < limits[i]:
            heapq.heapreplace(queue, (-votes[i] / (2 * held[i] + 1), i))
        else:
            heapq.heappop(queue)
    return held


def block_quotas(targets: dict, shards: dict, max_repeats: int) -> dict:
    """Words that each shard of each source gives: ``targets`` has whole words per source, ``shards`` their sizes.

    Blocks of equally many words go one by one to the source and shard with the highest quotient.
    Then each shard's last block may grow or shrink by one at most, so that every source, however
    small, meets its target. No shard gives more than ``max_repeats`` times its size.
    """
    owners = [(source, size) for source, sizes in shards.items() for size in sizes]
    total = sum(targets.values())
    block = max(1, total // (SHARD_BLOCKS * max(1, len(owners))))
    votes = [targets[source] * size / max(1, sum(shards[source])) for source, size in owners]
    held = iter(sainte_lague(votes, total // block, [-(-max_repeats * size // block) for _, size in owners]))
    quotas: dict = {}
    for source, sizes in shards.items():
        own = quotas[source] = [min(next(held) * block, max_repeats * size) for size in sizes]
        rest = targets[source] - sum(own)
        for i, size in enumerate(sizes):
            change = max(-own[i], -block, min(rest, block, max_repeats * size - own[i]))
            own[i] += change
            rest -= change
            if not rest:
                break
    return quotas


def mix_sources(
    docs: DataFrame,
    weigh: Callable[[list[str | None]], dict[str | None, float]] = cycled_weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 11,
) -> DataFrame:
    """How many words of each row of ``docs`` (doc_id, text, source) the mix takes.

    Returns doc_id, size, source_size, target and taken, where ``taken`` counts repeats. The mix
    has ``share`` times the words of all documents, and each source its target, rounded to whole
    words. Only the last document that a shard gives is taken in part. Null texts have no words; a
    null source is a source. Rows with a null doc_id or repeated rows are mixed like any others. One row per source and shard, at most
    ``MAX_SHARDS`` and one more per source, is gathered to deal the blocks.
    """
    spark = docs.sparkSession
    rows = reliable_checkpoint(docs.select("doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("bigint").alias("size")))
    place = F.xxhash64(F.lit(seed), "doc_id")
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    total = sum(sizes.values())
    targets = target_sizes(sizes, weigh(list(sizes)), share * total, max_repeats)
    per_shard = max(SHARD_WORDS, total // MAX_SHARDS)
    sources = spark.createDataFrame(
        [(s, size, targets[s], 1 + size // per_shard) for s, size in sizes.items()],
        "source string, source_size bigint, target double, shards int",
    )
    dealt = rows.join(sources, rows["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    dealt = dealt.withColumn("place", place).withColumn("shard", F.pmod("place", "shards").cast("int"))
    shards: dict = {s: [] for s in sizes}
    for r in dealt.groupBy("source", "shard").agg(F.sum("size").alias("size")).collect():
        shards[r["source"]].append((r["shard"], r["size"]))
    for own in shards.values():
        own.sort()
    dealt_words = block_quotas({s: round(t) for s, t in targets.items()}, {s: [n for _, n in own] for s, own in shards.items()}, max_repeats)
    quotas = [(s, shard, size, quota) for s, own in shards.items() for (shard, size), quota in zip(own, dealt_words[s])]
    takes = spark.createDataFrame(quotas, "of_source string, of_shard int, shard_size bigint, quota bigint")
    line = Window.partitionBy("source", "shard").orderBy("place", "doc_id", "size")
    begin = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rounds = F.expr("quota div greatest(shard_size, 1)")
    last = F.greatest(F.lit(0), F.least(F.col("size"), F.col("quota") - rounds * F.col("shard_size") - F.col("begin")))
    return (
        dealt.withColumn("begin", begin)
        .join(takes, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("shard") == F.col("of_shard")))
        .select("doc_id", "size", "source_size", "target", (rounds * F.col("size") + last).cast("bigint").alias("taken"))
    )


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mix``, made by ``mix_sources(docs)``, takes them.

    A document that the mix takes in part is used whole if at least half of it is taken. Rows
    with a null doc_id, or without words, are never taken. Of a doc_id with several rows, all are
    used as often as the one taken most.
    """
    copies = mix.groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.greatest("size", F.lit(1)))).cast("int").alias("copies"))
    copies = copies.where("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return docs.join(copies.select("doc_id"), "doc_id").select(docs.columns)
