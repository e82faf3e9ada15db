"""Split and hash the texts of an Arrow column with numpy, many documents at a time.

Words are runs of bytes other than ASCII white space. Spans (words, lines,
whole texts) are hashed to 64 bits from one running sum over the bytes, so a
span costs the same whatever its length. Slices of a few megabytes keep the
arrays small; a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
FACTOR = 0x9E3779B97F4A7C15


class Texts(NamedTuple):
    """Consecutive rows of a column: their UTF-8 bytes and where each row begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Start and end byte of every word; ``first[i]`` words lie before row i."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The rows of a string column in slices of about ``size`` bytes; a null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[ord("A"):ord("Z") + 1] += np.uint64(32)
    return mix(codes + np.uint64(1))


@cache
def _powers(factor: int, size: int) -> np.ndarray:
    powers = np.full(size, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def span_hasher(data: np.ndarray, fold_case: bool = False) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives a 64-bit hash of the bytes from each start to its end; ``fold_case`` reads A-Z as a-z."""
    size = SLICE_BYTES if len(data) < SLICE_BYTES else len(data) + 1
    powers = _powers if size == SLICE_BYTES else _powers.__wrapped__
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(fold_case)[data] * powers(FACTOR, size)[:len(data)], out=total[1:])
    inverse = powers(pow(FACTOR, -1, 1 << 64), size)
    return lambda start, end: mix((total[end] - total[start]) * inverse[start])


def hash_words(part: Texts, words: Words, fold_case: bool = False) -> np.ndarray:
    return span_hasher(part.data, fold_case)(words.start, words.end)


def count_marked(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes (or words) of each row are marked."""
    total = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def split_words(texts: Texts) -> Words:
    inside = ~SPACE[texts.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.diff(texts.offsets) > 0
    first, last = texts.offsets[:-1][filled], texts.offsets[1:][filled] - 1
    begins[first], ends[last] = inside[first], inside[last]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, texts.offsets))


def hash_windows(hashes: np.ndarray, length: int, factor: int = FACTOR) -> np.ndarray:
    """A hash of every ``length`` consecutive words; windows across two rows are the caller's to leave out.

    Hashes with different odd factors are independent of each other.
    """
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * np.uint64(factor) + hashes[i:i + count]
    return mix(total)


def within_rows(words: Words, length: int) -> np.ndarray:
    """Which word positions begin a window of ``length`` words inside their row."""
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.start))
    return left >= length


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once, and does an equal key come before it?"""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again, later
