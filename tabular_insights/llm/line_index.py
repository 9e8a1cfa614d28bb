"""Remove lines that several documents share, with an index that documents can enter and leave.

The index has one row per shard of line keys: a cuckoo filter, and an exact table that counts the
documents holding each line and names the first of them. A line that the filter doesn't know is
surely new and skips the exact table. When a document leaves, counts go down, and lines that no
document holds any more leave the filter too, which cuckoo filters allow.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.config import reliable_checkpoint
from tabular_insights.llm.text_runs import mix

#: Lines with fewer code points are never dropped.
MIN_LENGTH = 10
#: A new index gets one shard for this many bytes of text.
SHARD_BYTES = 20_000_000
#: Lines with more than this share of all references are common; so there are 10,000 at most.
COMMON_SHARE = 1e-4

INDEX = "shard int, shards int, n_references bigint, filter binary, keys binary, n_docs binary, first_docs binary"
_CHANGES = "shard int, key binary, n_docs bigint, first_doc bigint"
_NOBODY = np.iinfo(np.int64).max


class CuckooFilter:
    """16-bit fingerprints in buckets of four; each may lie in either of two buckets."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter of distinct hashes that is half full at most."""
        size = max(4, 1 << (len(hashes) // 2).bit_length())
        while True:
            made = cls(np.zeros((size, 4), dtype=np.uint16))
            if made.insert(hashes):
                return made
            size *= 2

    def _jump(self, prints: np.ndarray) -> np.ndarray:
        """What leads from one of a fingerprint's buckets to the other, both ways."""
        return (mix(prints.astype(np.uint64)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = np.maximum(hashes & np.uint64(0xFFFF), 1).astype(np.uint16)
        bucket = ((hashes >> np.uint64(16)) & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return prints, bucket, bucket ^ self._jump(prints)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """False only for hashes that are surely not in the filter."""
        prints, one, other = self._places(hashes)
        return ((self.slots[one] == prints[:, None]) | (self.slots[other] == prints[:, None])).any(axis=1)

    def insert(self, hashes: np.ndarray, max_turns: int = 500) -> bool:
        """Add hashes; False if some found no place, which leaves the filter unusable."""
        prints, bucket, _ = self._places(hashes)
        for turn in range(max_turns):
            if not len(prints):
                return True
            # One fingerprint enters each bucket per turn. In a full one it takes another's place.
            entering = np.unique(bucket, return_index=True)[1]
            into = bucket[entering]
            free = self.slots[into] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), turn % 4)
            displaced = self.slots[into, slot]
            self.slots[into, slot] = prints[entering]
            out = displaced > 0
            prints = np.concatenate([np.delete(prints, entering), displaced[out]])
            bucket = np.concatenate([np.delete(bucket, entering), into[out] ^ self._jump(displaced[out])])
        return not len(prints)

    def remove(self, hashes: np.ndarray) -> None:
        """Take out hashes that were inserted before."""
        prints, one, other = self._places(hashes)
        while len(prints):
            turn = np.unique(np.minimum(one, other), return_index=True)[1]
            here = (self.slots[one[turn]] == prints[turn, None]).any(axis=1)
            bucket = np.where(here, one[turn], other[turn])
            held = self.slots[bucket] == prints[turn, None]
            found = held.any(axis=1)
            self.slots[bucket[found], held.argmax(axis=1)[found]] = 0
            prints, one, other = (np.delete(x, turn) for x in (prints, one, other))


class LineShard(NamedTuple):
    """The lines of one shard: a filter before exact counts, which are sorted by key."""

    filter: CuckooFilter
    keys: np.ndarray
    n_docs: np.ndarray
    first_docs: np.ndarray

    @classmethod
    def read(cls, row: dict | None) -> LineShard:
        if row is None:
            return cls(CuckooFilter.of(np.zeros(0, np.uint64)), np.zeros(0, "S16"), np.zeros(0, np.int64), np.zeros(0, np.int64))
        slots = np.frombuffer(row["filter"], np.uint16).reshape(-1, 4).copy()
        counts = [np.frombuffer(row[c], np.int64).copy() for c in ("n_docs", "first_docs")]
        return cls(CuckooFilter(slots), np.frombuffer(row["keys"], "S16"), *counts)

    def changed(self, keys: np.ndarray, n_docs: np.ndarray, first_docs: np.ndarray, leaving: bool) -> LineShard:
        """With counts changed by ``n_docs`` for distinct sorted keys.

        First documents are the smaller ones of old and new, or the new ones if documents leave.
        """
        known = np.flatnonzero(self.filter.contains(_hashes(keys)))
        at = np.searchsorted(self.keys, keys[known])
        exact = at < len(self.keys)
        exact[exact] = self.keys[at[exact]] == keys[known[exact]]
        known, at = known[exact], at[exact]
        self.n_docs[at] += n_docs[known]
        self.first_docs[at] = first_docs[known] if leaving else np.minimum(self.first_docs[at], first_docs[known])
        new = np.ones(len(keys), dtype=bool)
        new[known] = False
        new &= n_docs > 0
        gone = self.n_docs <= 0
        self.filter.remove(_hashes(self.keys[gone]))
        merged = [np.concatenate([a[~gone], b[new]]) for a, b in zip(self[1:], (keys, n_docs, first_docs))]
        order = np.argsort(merged[0], kind="stable")
        merged = [x[order] for x in merged]
        fits = 2 * len(merged[0]) <= self.filter.slots.size and self.filter.insert(_hashes(keys[new]))
        return LineShard(self.filter if fits else CuckooFilter.of(_hashes(merged[0])), *merged)


def _hashes(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys).view(np.uint64)[::2]


def line_keys(text: bytes) -> list[bytes | None]:
    """The key of every line of a UTF-8 text; None for lines too short to be dropped.

    ASCII white space at both ends and the case of A-Z don't count.
    """
    keys = []
    for line in text.split(b"\n"):
        line = line.strip(b" \t\n\v\f\r").lower()
        # A code point has four bytes at most.
        long = len(line) >= 4 * MIN_LENGTH or len(line) >= MIN_LENGTH and len(line.decode(errors="replace")) >= MIN_LENGTH
        keys.append(blake2b(line, digest_size=16).digest() if long else None)
    return keys


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _line_changes(docs: DataFrame, shards: int, sign: int) -> DataFrame:
    """Each line key with its number of documents, times ``sign``, and the first of them.

    Counted within Arrow batches first, so that a line of very many documents is few rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[bytes, list[int]] = {}
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                for key in set(line_keys(text)) - {None} if doc is not None else ():
                    n = held.setdefault(key, [0, doc])
                    n[0] += 1
                    n[1] = min(n[1], doc)
            keys = list(held)
            shard = np.frombuffer(b"".join(keys), np.uint64)[1::2] % np.uint64(shards)
            n_docs = np.array([n for n, _ in held.values()], dtype=np.int64) * sign
            yield pa.record_batch({
                "shard": pa.array(shard.astype(np.int32)), "key": pa.array(keys, pa.binary()),
                "n_docs": pa.array(n_docs), "first_doc": pa.array([first for _, first in held.values()], pa.int64()),
            })

    return _documents(docs).mapInArrow(count, _CHANGES)


def _apply(index: DataFrame, changes: DataFrame, shards: int, leaving: bool) -> DataFrame:
    def update(held: pa.Table, changed: pa.Table) -> pa.Table:
        row = held.to_pylist()[0] if len(held) else None
        if len(changed):
            shard = changed["shard"][0].as_py()
            keys, at = np.unique(np.frombuffer(b"".join(changed["key"].to_pylist()), "S16"), return_inverse=True)
            n_docs, first = np.zeros(len(keys), np.int64), np.full(len(keys), _NOBODY)
            np.add.at(n_docs, at, changed["n_docs"].to_numpy())
            np.minimum.at(first, at, changed["first_doc"].to_numpy())
            lines = LineShard.read(row).changed(keys, n_docs, first, leaving)
            row = {
                "shard": shard, "shards": shards, "n_references": int(lines.n_docs.sum()), "filter": lines.filter.slots.tobytes(),
                "keys": lines.keys.tobytes(), "n_docs": lines.n_docs.tobytes(), "first_docs": lines.first_docs.tobytes(),
            }
        return pa.Table.from_pylist([row], schema=_INDEX_ARROW)

    return reliable_checkpoint(index.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(update, INDEX))


_INDEX_ARROW = pa.schema([
    ("shard", pa.int32()), ("shards", pa.int32()), ("n_references", pa.int64()), ("filter", pa.binary()),
    ("keys", pa.binary()), ("n_docs", pa.binary()), ("first_docs", pa.binary()),
])


def add_documents(docs: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """An index of the lines of ``docs`` (doc_id, text), and of those that ``index`` has already.

    Null texts have no lines, and rows without a doc_id are left out. A document must not be added
    twice. The index is an ordinary table and can be stored as one. Its number of shards is set
    when it is made, for about ``SHARD_BYTES`` of text each; index the corpus anew once it has
    grown a hundred times.
    """
    if index is None or index.isEmpty():
        n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        index, shards = docs.sparkSession.createDataFrame([], INDEX), 1 + n_bytes // SHARD_BYTES
    else:
        shards = index.select("shards").first()[0]
    return _apply(index, _line_changes(docs, shards, 1), shards, leaving=False)


def remove_documents(index: DataFrame, removed: DataFrame, remaining: DataFrame) -> DataFrame:
    """The index without the documents ``removed``, as if it had never held them.

    ``remaining`` are all others in the index. They tell which document is now the first to hold
    a line whose first holder leaves; only lines of removed documents are looked up there.
    """
    if index.isEmpty():
        return index
    shards = index.select("shards").first()[0]
    leaving = _line_changes(removed, shards, -1).withColumn("first_doc", F.lit(_NOBODY))
    others = _line_changes(remaining, shards, 1).withColumn("n_docs", F.lit(0).cast("bigint"))
    others = others.join(leaving.select("key").distinct(), "key", "left_semi").select(leaving.columns)
    return _apply(index, leaving.unionByName(others), shards, leaving=True)


def repeated_lines(index: DataFrame) -> DataFrame:
    """``key``, ``n_docs`` and ``first_doc`` of the lines that several documents hold."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lines = LineShard.read(row)
                shared = np.flatnonzero(lines.n_docs > 1)
                yield pa.record_batch({
                    "key": pa.array([row["keys"][16 * i : 16 * i + 16] for i in shared.tolist()], pa.binary()),
                    "n_docs": pa.array(lines.n_docs[shared]), "first_doc": pa.array(lines.first_docs[shared]),
                })

    return index.mapInArrow(unpack, "key binary, n_docs bigint, first_doc bigint")


def drop_repeated_lines(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Texts without the lines that an earlier document of the index holds.

    Returns doc_id, text, n_lines (before) and n_dropped for every row of ``docs``. A line stays in
    the document with the smallest doc_id that holds it, there as often as it occurs. Null and
    empty texts are one empty line. Rows without a doc_id stay as they are.
    """
    repeated = repeated_lines(index)
    references = index.agg(F.sum("n_references")).first()[0] or 0
    common = {bytes(r["key"]): r["first_doc"] for r in repeated.where(F.col("n_docs") > COMMON_SHARE * references).collect()}

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lines to look up in the index: all but the common ones, which every task knows."""
        for batch in batches:
            found = [
                (doc, key) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()) if doc is not None
                for key in set(line_keys(text)) - {None} if key not in common
            ]
            yield pa.record_batch({"doc_id": pa.array([d for d, _ in found], pa.int64()), "key": pa.array([k for _, k in found], pa.binary())})

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for doc, text, unwanted in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "unwanted"))):
                unwanted = set(unwanted or ())
                kept = [
                    line for line, key in zip(text.split(b"\n"), line_keys(text))
                    if key is None or doc is None or key not in unwanted and common.get(key, doc) == doc
                ]
                texts.append(b"\n".join(kept))
                n_lines.append(1 + text.count(b"\n"))
                n_dropped.append(n_lines[-1] - len(kept))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "text": pa.array(texts, pa.binary()).cast(pa.string()),
                "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64()),
            })

    docs = _documents(docs)
    held = docs.mapInArrow(others, "doc_id bigint, key binary").join(repeated, "key").where("doc_id != first_doc")
    unwanted = held.groupBy("doc_id").agg(F.collect_set("key").alias("unwanted"))
    return docs.join(unwanted, "doc_id", "left").mapInArrow(keep, "doc_id bigint, text string, n_lines bigint, n_dropped bigint")
