"""Token ids of documents in files of independent zstandard frames.

A file holds one frame for each document, in ascending doc_id order, then two skippable frames:
the doc_ids, and a seek table in the public zstd seekable format (compressed size, size and
checksum of every frame). A reader finds a document's frame from these and decompresses no other.
Any zstandard tool can decompress the whole file.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabular_insights.config import reliable_checkpoint
from tabular_insights.llm.common import whole_text
from tabular_insights.llm.word_tokens import word_tokenizer

_IDS_FRAME, _SEEK_FRAME, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: Stands for a null doc_id in a file.
_NO_ID = -(2**63)
_ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_FOOTER = struct.Struct("<IBI")
MANIFEST_SCHEMA = "path string, first_id bigint, n_docs bigint, n_tokens bigint"


def write_frames(out: io.RawIOBase, documents: Iterable[tuple[int | None, bytes]]) -> None:
    """Write each document's packed ids as a frame, then the doc_ids and the seek table."""
    packer = zstandard.ZstdCompressor(level=3)
    doc_ids, entries = [], []
    for doc_id, ids in documents:
        frame = packer.compress(ids)
        out.write(frame)
        doc_ids.append(_NO_ID if doc_id is None else doc_id)
        entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
    names = np.array(doc_ids, dtype="<i8").tobytes()
    out.write(struct.pack("<II", _IDS_FRAME, len(names)) + names)
    table = np.array(entries, dtype=_ENTRY).tobytes() + _FOOTER.pack(len(entries), 0x80, _SEEKABLE)
    out.write(struct.pack("<II", _SEEK_FRAME, len(table)) + table)


class FrameFile:
    """Random access to the documents of one file."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, io.SEEK_END)
        count, _, magic = _FOOTER.unpack(self._at(end - _FOOTER.size, _FOOTER.size))
        if magic != _SEEKABLE:
            raise ValueError("the file has no seek table")
        table = end - _FOOTER.size - count * _ENTRY.itemsize
        self.entries = np.frombuffer(self._at(table, count * _ENTRY.itemsize), dtype=_ENTRY)
        self.doc_ids = np.frombuffer(self._at(table - 8 - 8 * count, 8 * count), dtype="<i8")
        self.offsets = np.concatenate(([0], np.cumsum(self.entries["stored"], dtype=np.int64)))

    def _at(self, offset: int, size: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(size)

    def read(self, i: int) -> bytes:
        """The packed ids of the i-th document; a damaged frame is refused."""
        size = int(self.entries["size"][i])
        ids = zstandard.ZstdDecompressor().decompress(self._at(int(self.offsets[i]), int(self.entries["stored"][i])), max_output_size=size) if size else b""
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != self.entries["checksum"][i]:
            raise ValueError(f"document {i} of the file is damaged")
        return ids

    def find(self, doc_id: int) -> list[bytes]:
        """The packed ids of every document with this doc_id."""
        return [self.read(i) for i in range(*np.searchsorted(self.doc_ids, [doc_id, doc_id + 1]))]


def write_token_files(docs: DataFrame, tokenizer: str, out_dir: str, end_id: int | None = None) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and write the files under ``out_dir``.

    Returns the manifest, one row per file in order: path, first_id, n_docs, n_tokens. A null
    text is an empty document, which holds ``end_id`` alone. Repeated rows are written as often
    as they occur; a null doc_id comes first. A task that runs again writes a new file, and only
    files in the manifest count.
    """
    target, folder = fs.FileSystem.from_uri(out_dir)
    target.create_dir(folder, recursive=True)
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"tokens-{uuid.uuid4().hex}.zst"
        seen = {"first_id": None, "n_docs": 0, "n_tokens": 0}

        def documents(first: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
            for batch in chain([first], batches):
                encoded = word_tokenizer(tokenizer).encode(batch["text"].to_pylist())
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                    seen["first_id"] = doc_id if not seen["n_docs"] else seen["first_id"]
                    seen["n_docs"] += 1
                    seen["n_tokens"] += (len(ids) + len(end)) // 4
                    yield doc_id, ids + end

        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        system, place = fs.FileSystem.from_uri(out_dir)
        with system.open_output_stream(f"{place}/{name}", compression=None) as out:
            write_frames(out, documents(first))
        yield pa.RecordBatch.from_pylist([{"path": f"{out_dir}/{name}"} | seen], schema=pa.schema(
            [("path", pa.string()), ("first_id", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]
        ))

    ordered = docs.select("doc_id", whole_text().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return reliable_checkpoint(ordered.mapInArrow(write, MANIFEST_SCHEMA))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files: doc_id, start (ids before it), n_tokens and ids_crc32."""
    # One small row per file; equal first_ids can't part a file's own documents.
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                system, place = fs.FileSystem.from_uri(path)
                with system.open_input_file(place) as source:
                    held = FrameFile(source)
                    sizes = held.entries["size"].astype(np.int64) // 4
                    yield pa.record_batch({
                        "doc_id": pa.array(held.doc_ids, mask=held.doc_ids == _NO_ID),
                        "start": start + np.cumsum(sizes) - sizes,
                        "n_tokens": sizes,
                        "ids_crc32": pa.array([zlib.crc32(held.read(i)) for i in range(len(sizes))], pa.int64()),
                    })

    # Few rows stand for much work, so each file gets a task of its own.
    files = files.select("path", "start").repartition(max(1, manifest.count()), "path")
    return files.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
