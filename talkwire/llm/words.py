"""Words of Arrow text columns as NumPy arrays: places and 64-bit hashes, without Python strings.

Texts stay in Arrow's byte buffer. Batches are cut into slices of bounded size on document
boundaries, so memory follows the slice and not the batch; a single longer text is its own slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def byte_class(outside: bytes) -> np.ndarray:
    """Lookup table that is true for every byte that is not in ``outside``."""
    table = np.ones(256, bool)
    table[list(outside)] = False
    return table


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random value for each byte; A-Z share those of a-z."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE), np.full(size, INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``size`` at least of the hash base and of its inverse, modulo 2**64."""
    return _powers(1 << max(SLICE_BYTES.bit_length(), size.bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece have ``most`` bytes at most, or are one text."""
    for batch in batches:
        ends = text_bytes(batch.column(text))[1]
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes, end to end, and where each text starts, with the end of the last. Null is empty."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, places, data = column.buffers()
    places = np.frombuffer(places, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[places[0] : places[-1]], places - places[0]


@dataclass
class Words:
    """Words of several texts in order: byte places, number of the text, and hash with A-Z as a-z."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # of each text, with the number of all words at the end


def find_words(data: np.ndarray, places: np.ndarray, inside: np.ndarray) -> Words:
    """Longest runs of bytes for which ``inside`` is true, never across texts."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64), np.zeros(len(places), np.int64))
    word = inside[data]
    before = np.empty(n, bool)
    before[0], before[1:] = False, word[:-1]
    before[places[:-1][places[:-1] < n]] = False
    after = np.empty(n, bool)
    after[-1], after[:-1] = False, word[1:]
    after[places[1:][places[1:] > 0] - 1] = False
    start, end = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    up, down = powers(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_values()[data] * down[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * up[start] + (end - start).astype(np.uint64))
    return Words(start, end, np.searchsorted(places, start, "right") - 1, hashes, np.searchsorted(start, places))


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each ``length`` consecutive words, and whether they lie within one text."""
    n = len(words.hash) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    total = words.hash[:n].copy()
    for k in range(1, length):
        total *= BASE
        total += words.hash[k : n + k]
    return mix(total), words.text[:n] == words.text[length - 1 :]
