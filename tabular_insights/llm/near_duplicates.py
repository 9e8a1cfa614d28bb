"""Classes of near-duplicate documents, by a chosen-path set similarity join.

Documents are sets of word shingles. A tree sends every set down a path of tokens that a random
order puts first in the set, so that similar sets tend to meet in the same node. Small nodes are
compared exhaustively. Large nodes are compared in parts. If that ties nearly all their sets
together, the few others are compared with every part; if not, the node branches by further tokens. Several independent trees bring the share of
links that none of them finds below a target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.config import reliable_checkpoint
from tabular_insights.llm.components import connected_components
from tabular_insights.llm.text_runs import mix, shingle_sets

#: With two tokens on the first branch, a pair of similarity s meets in a tree with probability
#: s^2. At 0.75, twelve trees miss 0.00005 of the pairs.
TREES = 12
#: These trees go first.
FIRST_TREES = 3
#: Large nodes branch twice at every step, which keeps at least 0.89 of such pairs together.
BRANCHES = 2
#: Nodes are compared exhaustively up to so many sets and shingles, but always up to FEW_SETS.
NODE_SETS, NODE_SHINGLES, FEW_SETS = 256, 1_000_000, 8
#: So many sets outside of a node's largest component are compared with each of its parts.
OUTSIDE_SETS = 1024
_FACTORS = mix(np.arange(2 * TREES, dtype=np.uint64)) | np.uint64(1)


def _signatures(offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each whole set, and its first node in every tree; zeros for empty sets."""
    held = np.flatnonzero(np.diff(offsets))
    whole = np.zeros(len(offsets) - 1, dtype=np.uint64)
    nodes = np.zeros((len(offsets) - 1, TREES), dtype=np.uint64)
    if len(held):
        starts = offsets[held]
        whole[held] = mix(np.add.reduceat(mix(values), starts))
        for t in range(TREES):
            first, second = (np.minimum.reduceat(values * _FACTORS[2 * t + i], starts) for i in (0, 1))
            nodes[held, t] = mix(first ^ mix(second + np.uint64(t)))
    return whole.view(np.int64), nodes.view(np.int64)


def _links(group: pa.Table, percent: int) -> pa.Table:
    """Compare all sets of a group; each set but the first of its component is tied to the first."""
    group = group.sort_by("set_id")
    ids = group["set_id"].to_numpy()
    lists = group["shingles"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, column, held = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    owner, order = owner[shared], np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(ids), len(ids)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        present = np.zeros((len(ids), 4096), dtype=np.float32)
        present[owner[a:b], column[a:b] - first] = 1
        common += present @ present.T
    alike = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    root = np.full(len(ids), -1)
    for i in range(len(ids)):
        if root[i] < 0:
            reached = new = alike[i] & (root < 0)
            while new.any():
                new = alike[new].any(axis=0) & ~reached & (root < 0)
                reached = reached | new
            root[reached] = i
            root[i] = i
    tied = root != np.arange(len(ids))
    return pa.table({"a": ids[tied], "b": ids[root[tied]]})


def near_duplicate_classes(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (doc_id, text).

    Documents are linked if their shared distinct shingles are at least ``percent`` of all that
    either has; ``component_id`` is the smallest doc_id that links reach, and ``kept`` marks it.
    A text with fewer words than a shingle is one shingle. A null text, or one without words, has
    none and is linked with nothing. A null doc_id is never kept and names no component. Repeated
    rows are copies of each other like any equal texts. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, values in shingle_sets(batch["text"], shingle_words):
                whole, nodes = _signatures(offsets, values)
                ends = pa.array(np.arange(len(nodes) + 1) * TREES, pa.int32())
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(first, len(whole)),
                    "n_shingles": np.diff(offsets),
                    "set_id": whole,
                    "nodes": pa.ListArray.from_arrays(ends, nodes.ravel()),
                })

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, values in shingle_sets(batch["text"], shingle_words):
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.view(np.int64))
                yield pa.record_batch({"set_id": _signatures(offsets, values)[0], "shingles": lists})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = reliable_checkpoint(docs.mapInArrow(sign, f"doc_id {id_type}, n_shingles bigint, set_id bigint, nodes array<bigint>"))
    sets = rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n_shingles"), F.first("nodes").alias("nodes")
    )
    members = reliable_checkpoint(_occupied(sets.select("set_id", "n_shingles", F.posexplode("nodes").alias("tree", "node"))))
    # Only documents that meet another one are read again; one stands for all with its set.
    wanted = members.select("set_id").distinct().join(sets, "set_id").select(_key("first_id").alias("doc_key")).distinct()
    held = reliable_checkpoint(
        docs.join(wanted, _key("doc_id") == F.col("doc_key"), "left_semi")
        .mapInArrow(shingles, "set_id bigint, shingles array<bigint>").dropDuplicates(["set_id"])
    )
    roots = _link_all(members, held, percent)
    classes = sets.join(roots, F.col("set_id") == F.col("member"), "left").select("set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "root").select("set_id", "component_id")
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")
    return (
        rows.where("n_shingles > 0").join(named, "set_id").select("doc_id", "n_shingles", "component_id")
        .unionByName(rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
        .select("doc_id", "n_shingles", "component_id", kept)
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, and all columns.

    The document with the smallest doc_id stays; of several rows with one doc_id, one does. Rows
    with a null doc_id can't be named and all stay.
    """
    kept = near_duplicate_classes(docs, shingle_words, percent).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where(F.col("doc_id").isNull()))


def _key(column: str) -> Column:
    """The id as text, with a value of its own for null."""
    return F.coalesce(F.col(column).cast("string"), F.lit("null"))


def _occupied(members: DataFrame) -> DataFrame:
    """Members (node, set_id, n_shingles) of nodes with several sets, with the parts to compare them in."""
    few = F.col("n_sets") <= FEW_SETS
    parts = F.greatest(F.ceil(F.col("n_sets") / NODE_SETS), F.ceil(F.col("weight") / NODE_SHINGLES))
    nodes = members.groupBy("node").agg(F.count("*").alias("n_sets"), F.sum("n_shingles").alias("weight")).where("n_sets > 1")
    return members.join(nodes.select("node", F.when(few, 1).otherwise(parts).cast("int").alias("parts")), "node")


def _branch(i: int) -> Column:
    """The node that a set goes to from ``node`` by the first of its tokens, in the i-th order there."""
    return F.xxhash64("node", F.lit(i), F.array_min(F.transform("shingles", lambda x: F.xxhash64(x, "node", F.lit(i)))))


def _open(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of nodes whose sets aren't all in one component yet.

    ``outside`` tells whether a set is outside of the node's largest component, and ``few_outside``
    whether so few sets are that each of them can be compared with the whole node.
    """
    tied = members.join(roots, F.col("set_id") == F.col("member"), "left").withColumn("root", F.coalesce("root", "set_id")).drop("member")
    components = tied.groupBy("node", "root").agg(F.count("*").alias("n_sets"), F.sum("n_shingles").alias("weight"))
    nodes = components.groupBy("node").agg(
        F.max(F.struct("n_sets", "weight", "root")).alias("main"), F.sum("n_sets").alias("n_sets"), F.sum("weight").alias("weight")
    ).where("n_sets > main.n_sets")
    few = (F.col("n_sets") - F.col("main.n_sets") <= OUTSIDE_SETS) & (F.col("weight") - F.col("main.weight") <= NODE_SHINGLES)
    nodes = nodes.select("node", F.col("main.root").alias("main"), few.alias("few_outside"))
    return tied.join(nodes, "node").withColumn("outside", F.col("root") != F.col("main")).drop("root", "main")


def _in_parts(members: DataFrame) -> DataFrame:
    """Deal each node's sets to its parts."""
    return members.withColumn("part", F.pmod(F.xxhash64("set_id", "node"), "parts").cast("int"))


def _link_all(members: DataFrame, held: DataFrame, percent: int) -> DataFrame:
    """Follow all trees to their ends; returns the component of every linked set.

    The first trees find most links, so that the others need to look only at nodes that these
    left open. An open node with few sets outside of its largest component ends when these have
    been compared with all its parts. Any other large node branches.
    """
    roots = members.sparkSession.createDataFrame([], "member bigint, root bigint")
    columns = ["node", "part", "parts", "set_id", "n_shingles", "ends"]
    for wave in (F.col("tree") < FIRST_TREES, F.col("tree") >= FIRST_TREES):
        nodes = _in_parts(_open(members.where(wave), roots)).withColumn("ends", F.col("parts") == 1)
        nodes = reliable_checkpoint(nodes.select(columns))
        while not nodes.isEmpty():
            groups = nodes.select("node", "part", "set_id").join(held, "set_id").groupBy("node", "part")
            found = groups.applyInArrow(lambda g: _links(g, percent), "a bigint, b bigint")
            roots = connected_components(roots.toDF("a", "b").unionByName(found))
            if nodes.where(~F.col("ends")).isEmpty():
                break
            left = reliable_checkpoint(_open(nodes.where(~F.col("ends")), roots))
            everywhere = F.when(F.col("outside"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
            last = left.where("few_outside").withColumn("part", F.explode(everywhere)).withColumn("ends", F.lit(True))
            branches = F.explode(F.array(*[_branch(i) for i in range(BRANCHES)]))
            deeper = left.where("not few_outside").join(held, "set_id").select("set_id", "n_shingles", branches.alias("node"))
            deeper = _in_parts(_occupied(deeper)).withColumn("ends", F.col("parts") == 1)
            nodes = reliable_checkpoint(last.select(columns).unionByName(deeper.select(columns)))
    return roots
