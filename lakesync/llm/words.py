"""Split and hash the words of many texts at once with numpy.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Texts arrive as Arrow string
arrays; their UTF-8 bytes are scanned as one buffer, so the cost per word is a
few vector operations instead of a Python call.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
"""Texts are scanned in slices of about this size, which bounds the memory of a worker."""

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)
STEP = 1024


class Words(NamedTuple):
    """Words of a slice of texts; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts have about ``size`` bytes together (one text at least)."""
    if not len(texts):
        return
    offsets = text_offsets(texts)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1
        end = min(max(end, begin + 1), len(texts))
        yield begin, end
        begin = end


def text_offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def find_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins and ends. A null text has none."""
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = text_offsets(texts) if len(texts) else np.zeros(1, dtype=np.int64)
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8, count=size, offset=int(offsets[0])) if size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text, by byte position. A null text has none."""
    data, offsets = find_bytes(texts)
    if lower:
        data = LOWER[data]
    size = len(data)
    inside = np.zeros(size + 1, dtype=bool)
    np.logical_not(SPACE[data], out=inside[:size])
    before = np.empty(size + 1, dtype=bool)
    before[0] = False
    before[1:] = inside[:size]
    edges = offsets[offsets < size]
    starts_here = inside & ~before
    starts_here[edges] = inside[edges]
    ends_here = before & ~inside
    ends_here[edges] |= before[edges]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def powers(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base`` to the 0, 1, ... n modulo 2**64, and the inverses.

    A running product can't be vectorised, so only two short ones are taken: power
    ``i * STEP + j`` is the product of powers ``i * STEP`` and ``j``.
    """
    inverse = pow(int(base), -1, 1 << 64)
    out = []
    for b in (int(base), inverse):
        low = np.full(STEP, b, dtype=np.uint64)
        high = np.full(n // STEP + 1, pow(b, STEP, 1 << 64), dtype=np.uint64)
        low[0] = high[0] = 1
        out.append(np.multiply.outer(np.multiply.accumulate(high), np.multiply.accumulate(low)).ravel()[: n + 1])
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, from one running sum."""
    up, down = powers(base, len(values))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def word_hashes(words: Words) -> np.ndarray:
    return range_hashes(words.data, words.starts, words.ends, BYTE_BASE)


def gram_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the word where each begins."""
    begin = np.arange(len(hashes))
    last = np.repeat(first[1:], np.diff(first)) if len(hashes) else begin
    begin = begin[begin + size <= last]
    return range_hashes(hashes, begin, begin + size, GRAM_BASE), begin


def run_lengths_to_index(first: np.ndarray) -> np.ndarray:
    """For offsets ``first``, the row that each element belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
