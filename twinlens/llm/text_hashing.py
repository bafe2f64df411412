"""Words of whole Arrow batches as 64-bit hashes, computed without a Python loop.

A word's hash is a polynomial in its bytes modulo 2**64, read off one running
sum over all bytes, so the cost is a few array operations for any number of
words.  Texts are taken as UTF-8: a class of bytes that contains either all
or none of 0x80-0xFF never splits a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
STEP = np.uint64(0xD1342543DE82EF95)

#: Bytes as they are, and as they are after lower-casing A-Z.
AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of the rows ``first`` to ``last`` (exclusive) of a batch.

    Row ``first + i`` has the words ``bounds[i]`` to ``bounds[i + 1]``.  Word j
    is ``text[begins[j] : ends[j]]``; ``sums`` and ``inverse`` give the hash of
    any part of ``text``, which is in lower case unless asked for as it is.
    """

    first: int
    last: int
    hashes: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray

    def part(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of parts of the text; a whole word has its own hash."""
        return mix((self.sums[ends] - self.sums[begins]) * self.inverse[begins])


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in the inclusive ``ranges``."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row's begin; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8), bounds


def slices(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Runs of rows with about ``size`` bytes of text; a longer text stands alone."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def hashed_words(
    column: pa.Array, word_bytes: np.ndarray, size: int = SLICE_BYTES, case: np.ndarray = LOWER
) -> Iterator[Words]:
    """Hash every maximal run of ``word_bytes`` in each text, lower-casing A-Z.

    About ``size`` bytes of text are taken at once, which bounds the memory of a task.  ``case`` AS_IS keeps capitals.
    """
    data, bounds = utf8(column)
    power = inverse = np.ones(1, dtype=np.uint64)
    for first, last in slices(bounds, size):
        text = case[data[bounds[first] : bounds[last]]]
        rows = bounds[first : last + 1] - bounds[first]
        if len(text) >= len(power):
            power = np.full(len(text) + 1, BASE, dtype=np.uint64)
            inverse = np.full(len(text) + 1, INVERSE, dtype=np.uint64)
            power[0] = inverse[0] = 1
            power, inverse = np.cumprod(power), np.cumprod(inverse)
        inside = np.zeros(len(text) + 1, dtype=bool)
        inside[:-1] = word_bytes[text]
        begins = inside[:-1].copy()
        begins[1:] &= ~inside[:-2]
        edges = rows[:-1][rows[:-1] < len(text)]
        begins[edges] = inside[edges]
        ends = inside[:-1] & ~inside[1:]
        ends[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * power[: len(text)], out=sums[1:])
        hashes = mix((sums[ends] - sums[begins]) * inverse[begins])
        yield Words(first, last, hashes, np.searchsorted(begins, rows), text, begins, ends, sums, inverse)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each row's begin.

    A row with fewer words has its whole sequence as one run; a row without
    words has none.
    """
    bounds, total = words.bounds, len(words.hashes)
    counts = np.diff(bounds)
    left = np.repeat(bounds[1:], counts) - np.arange(total)
    padded = np.concatenate([words.hashes, np.zeros(width, dtype=np.uint64)])
    runs = np.zeros(total, dtype=np.uint64)
    for step in range(width):
        runs = np.where(left > step, runs * STEP + padded[step : step + total], runs)
    kept = left >= width
    kept[bounds[:-1][(counts > 0) & (counts < width)]] = True
    return mix(runs[kept]), running(kept)[bounds]


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's values sorted and without repeats, and where each row's begin."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    values = values[np.lexsort((values, rows))]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[new], running(new)[bounds]


def joined(words: Words, kept: np.ndarray) -> pa.Array:
    """Each row's ``kept`` words (a mask over all words), joined by single spaces."""
    begins, ends = words.begins[kept], words.ends[kept]
    places = running(ends - begins + 1)
    source = np.arange(places[-1]) + np.repeat(begins - places[:-1], ends - begins + 1)
    text = np.append(words.text, np.uint8(32))[source]
    text[places[1:] - 1] = 32
    bounds = running(kept)[words.bounds]
    filled = bounds[1:] > bounds[:-1]
    text = np.delete(text, places[bounds[1:][filled]] - 1)
    offsets = (places[bounds] - running(filled)).astype(np.int32)
    return pa.StringArray.from_buffers(len(filled), pa.py_buffer(offsets), pa.py_buffer(text))


def running(counts: np.ndarray) -> np.ndarray:
    """The sum of ``counts`` before each position, and of all."""
    return np.concatenate([[0], np.cumsum(counts)])
