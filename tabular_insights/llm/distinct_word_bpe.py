"""Byte-level BPE by encoding each distinct word of a corpus once.

Texts are cut into words that no merge crosses. Each block of documents keeps its word positions
as numbers and lists its distinct words. The words of all blocks meet by hash, so that each is
encoded once; their ids go back to the blocks that asked, where the documents are put together
by position. Word lists and ids travel packed, because single words would weigh many times more
in a shuffle.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tabular_insights.llm.common import whole_text

#: The split pattern that byte-level rank files are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: By default, a block's documents hold about this many characters together.
BLOCK_CHARS = 16_000_000
#: A space starts a word only between characters that aren't white space.
_WIDE_GAP = re.compile(r"\s | \s")
_WORD_START = re.compile(r"(?<=\S) (?=\S)")


@cache
def rank_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, without special tokens."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@cache
def token_bytes(path: str) -> pa.Array:
    """The token-byte table: at each id, the bytes of its token."""
    ranks = rank_encoding(path)._mergeable_ranks
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.binary())


def words_of(text: str) -> list[str]:
    """Pieces that make up the text; the split pattern never crosses from one to the next."""
    words = _WORD_START.split(text) if _WIDE_GAP.search(text) else text.split(" ")
    return words[:1] + [f" {w}" for w in words[1:]]


def join_by_id(ids: np.ndarray, table: pa.Array) -> bytes:
    """The table's values at the ids, one after the other. With the token-byte table, this decodes."""
    starts = np.frombuffer(table.buffers()[1], dtype=np.int32)
    body = np.frombuffer(table.buffers()[2], dtype=np.uint8)
    return body[_ranges(starts[ids], starts[ids + 1] - starts[ids])].tobytes()


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each length, one after the other."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _pack(**columns: pa.Array | np.ndarray) -> bytes:
    """Named arrays of any lengths as one compressed value."""
    lists = {k: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for k, v in columns.items()}
    batch, out = pa.record_batch(lists), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def _unpack(payload: bytes, *names: str) -> list[pa.Array]:
    batch = pa.ipc.open_stream(payload).read_next_batch()
    return [batch[name].flatten() for name in names]


def _planes(numbers: np.ndarray) -> np.ndarray:
    """All lowest bytes of 32-bit numbers, then all second bytes, and so on, which compress better."""
    return numbers.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T.ravel()


def _numbers(planes: pa.Array) -> np.ndarray:
    """The numbers whose bytes ``_planes`` has sorted."""
    return np.ascontiguousarray(np.asarray(planes).reshape(4, -1).T).view("<u4").ravel()


def encode_documents(
    docs: DataFrame, ranks: str, block_chars: int = BLOCK_CHARS, then: Callable | None = None, schema: str = "doc_id bigint, ids binary"
) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) for every row of ``docs``.

    Ids are those of the tiktoken library for the rank file. A null text is empty and has no ids.
    Repeated rows and null or repeated doc_ids each keep a row of their own; other columns are
    ignored. Smaller blocks need less memory in a task and shuffle more, as each block asks for its
    own distinct words.

    ``then`` turns an iterator of Arrow batches of these columns into another, with ``schema``.
    It runs where documents are put together, which saves every task a second Python process.

    ``docs`` should come from stored files or a checkpoint: a task that runs again after a lost
    executor must see the same rows in the same order, because blocks are numbered by them.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packets = "block bigint, part int, payload binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for n, (doc_ids, positions, codes) in enumerate(_blocks(batches, block_chars)):
            sizes = [len(p) for p in positions]
            found = np.concatenate(positions)
            counts = np.bincount(found)
            # Words are numbered from 1 by frequency. Those that occur once come last, in the order
            # of the text, and all go by 0.
            order = np.argsort(-counts, kind="stable")
            number = np.empty(len(order), dtype="<u4")
            number[order] = np.arange(1, len(order) + 1)
            number[counts == 1] = 0
            words = pa.array(codes, pa.large_string()).take(pa.array(order))
            homes = np.fromiter((zlib.crc32(w.encode()) % parts for w in codes), np.int64, len(codes))[order]
            packed = [_pack(
                doc_id=pa.array(doc_ids, pa.int64()),
                size=np.array(sizes, dtype="<u4"),
                home=_planes(homes),
                word=_planes(number[found]),
            )]
            by_home = np.argsort(homes, kind="stable")
            used, firsts = np.unique(homes[by_home], return_index=True)
            for own in np.split(by_home, firsts[1:]):
                packed.append(_pack(word=words.take(pa.array(own))))
            yield pa.record_batch({
                "block": np.full(len(packed), task << 32 | n),
                # Documents have no part; a negative number spreads them and sorts before the parts.
                "part": np.concatenate(([-1 - (task + n) % parts], used)).astype(np.int32),
                "payload": pa.array(packed, pa.binary()),
            })

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        encoding = rank_encoding(ranks)
        for batch in batches:
            answers = []
            for part, payload in zip(batch["part"].to_pylist(), batch["payload"].to_pylist()):
                if part < 0:
                    answers.append(payload)
                    continue
                words = _unpack(payload, "word")[0].to_pylist()
                for word in words:
                    if word not in known:
                        known[word] = np.array(encoding.encode_ordinary(word), dtype="<u4").tobytes()
                found = [known[word] for word in words]
                sizes = np.array([len(x) // 4 for x in found], dtype="<u4")
                answers.append(_pack(size=sizes, id=np.frombuffer(b"".join(found), dtype="<u4")))
            yield pa.record_batch({"block": batch["block"], "part": batch["part"], "payload": pa.array(answers, pa.binary())})

    def assemble(group: pa.Table) -> pa.Table:
        packed = [x.as_py() for x in group.sort_by("part")["payload"]]
        doc_ids, doc_sizes, homes, words = _unpack(packed[0], "doc_id", "size", "home", "word")
        answers = [_unpack(payload, "size", "id") for payload in packed[1:]]
        sizes = np.concatenate([size for size, _ in answers]).astype(np.int64)
        ids = np.concatenate([own for _, own in answers])
        starts = np.cumsum(sizes) - sizes
        by_home = np.argsort(_numbers(homes), kind="stable")
        places = np.empty(len(by_home), dtype="<u4")
        places[by_home] = np.arange(len(by_home))
        numbers = _numbers(words)
        once = np.flatnonzero(numbers == 0)
        numbers[once] = np.arange(len(places) - len(once), len(places)) + 1
        words = places[numbers - 1]
        ends = np.cumsum(doc_sizes, dtype=np.int64)
        out = []
        for own in np.split(words, ends[:-1]):
            out.append(ids[_ranges(starts[own], sizes[own])].tobytes())
        done = pa.table({"doc_id": doc_ids, "ids": pa.array(out, pa.binary())})
        return pa.Table.from_batches(then(done.to_batches(max_chunksize=1000))) if then else done

    # Documents pass through the words' shuffle, so that texts are cut once and nothing is stored.
    cut_up = docs.select("doc_id", whole_text().alias("text")).mapInArrow(cut, packets)
    answers = cut_up.repartition(parts, "part").mapInArrow(encode, packets)
    return answers.groupBy("block").applyInArrow(assemble, schema)


DECODED = "doc_id bigint, n_tokens bigint, ids binary, text string"


def decoder(ranks: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds ``n_tokens`` and the decoded ``text`` to batches of doc_id and ids, with the schema ``DECODED``.

    Documents without ids have the empty text; null and repeated doc_ids stay as they are.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(first, 1000) for b in batches for first in range(0, len(b), 1000)):
            ids = [np.frombuffer(x, dtype="<u4") for x in batch["ids"].to_pylist()]
            texts = pa.array([join_by_id(x, token_bytes(ranks)).decode() for x in ids], pa.string())
            counts = pa.array([len(x) for x in ids], pa.int64())
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": counts, "ids": batch["ids"], "text": texts})

    return decode


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``n_tokens`` and the decoded ``text`` to stored rows of ``encode_documents``, as ``decoder`` does."""
    return encoded.select("doc_id", "ids").mapInArrow(decoder(ranks), DECODED)


def _blocks(batches: Iterator[pa.RecordBatch], block_chars: int) -> Iterator[tuple[list, list[np.ndarray], dict[str, int]]]:
    """Consecutive documents of about ``block_chars`` characters together.

    Yields their ids, the codes of each one's words in order, and the code of every word.
    """
    doc_ids, positions, codes, size = [], [], {}, 0
    for batch in batches:
        for doc_id, value in zip(batch["doc_id"], batch["text"]):
            text = value.as_py()
            doc_ids.append(doc_id.as_py())
            positions.append(np.array([codes.setdefault(w, len(codes)) for w in words_of(text)], dtype="<u4"))
            size += len(text)
            if size >= block_chars:
                yield doc_ids, positions, codes
                doc_ids, positions, codes, size = [], [], {}, 0
    if positions:
        yield doc_ids, positions, codes
