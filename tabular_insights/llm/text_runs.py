"""Texts as byte arrays, and hashes of their words, with numpy over Arrow string buffers.

Words are runs of anything but ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are handled in runs of about this many bytes, which bounds the memory of the work arrays.
RUN_BYTES = 500_000

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUE = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]  # A-Z count as a-z
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


class TextRun(NamedTuple):
    """Consecutive texts ``first``, ``first + 1``, ... of an array, each followed by a space.

    Text ``first + i`` is ``data[begins[i]:begins[i + 1] - 1]``.
    """

    first: int
    data: np.ndarray
    begins: np.ndarray


def text_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[TextRun]:
    """The UTF-8 bytes of the texts, a bounded run at a time; a null counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    body = np.zeros(0, dtype=np.uint8) if body is None else np.frombuffer(body, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + run_bytes, side="right")) - 1)
        begins = bounds[first : last + 1] - bounds[first] + np.arange(last - first + 1)
        data = np.full(int(begins[-1]), 32, dtype=np.uint8)
        text = np.ones(len(data), dtype=bool)
        text[begins[1:] - 1] = False
        data[text] = body[bounds[first] : bounds[last]]
        yield TextRun(first, data, begins)
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (splitmix64)."""
    x = np.atleast_1d(x) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** n modulo 2 ** 64; those for a usual run are kept."""
    usual = _usual_powers(base)
    return usual[: n + 1] if n < len(usual) else _all_powers(base, n)


def _all_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@cache
def _usual_powers(base: int) -> np.ndarray:
    return _all_powers(base, 2 * RUN_BYTES)


def piece_hashes(data: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every run of bytes between separators (a table of 256 flags)."""
    inside = np.concatenate(([False], ~separator[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers(_BASE, len(data))[:-1], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts]
    return starts, ends, mix(hashes ^ (ends - starts).astype(np.uint64))


def distinct_windows(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words, for texts of ``counts`` words each.

    Text ``i`` has the sorted hashes ``values[offsets[i]:offsets[i + 1]]``. A text with fewer
    words counts as one window; a text without words has none.
    """
    filled = np.where(counts == 0, 0, np.maximum(counts, size))
    begins = np.concatenate(([0], np.cumsum(filled)))
    offsets = np.zeros(len(counts) + 1, dtype=np.int64)
    if not begins[-1]:
        return offsets, np.zeros(0, dtype=np.uint64)
    # Zeros stand for the words that a short text lacks.
    spread = np.zeros(begins[-1], dtype=np.uint64)
    spread[np.arange(len(words)) + np.repeat(begins[:-1] - np.cumsum(counts) + counts, counts)] = words
    rolling = np.zeros(len(spread) - size + 1, dtype=np.uint64)
    for factor, k in zip(mix(np.arange(size, dtype=np.uint64)) | np.uint64(1), range(size)):
        rolling += spread[k : k + len(rolling)] * factor
    rolling = mix(rolling)
    pieces = []
    for i in np.flatnonzero(filled):
        own = rolling[begins[i] : begins[i + 1] - size + 1]
        own.sort()
        own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        offsets[i + 1] = len(own)
        pieces.append(own)
    return np.cumsum(offsets), np.concatenate(pieces)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct word shingles of each text as ``(first text, offsets, values)``, a run at a time.

    A shingle is a 64-bit hash, so two different ones are taken for each other about once in
    10^19 comparisons.
    """
    for run in text_runs(texts):
        starts, _, words = piece_hashes(run.data, SPACE)
        yield run.first, *distinct_windows(words, np.diff(np.searchsorted(starts, run.begins)), size)
