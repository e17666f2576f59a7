"""Whole-batch word splitting and hashing over Arrow text columns.

The functions work on one Arrow batch at a time with numpy, on the UTF-8 bytes of all its
texts at once, so no Python code runs per word. Texts are processed in blocks of a few
megabytes, which bounds the memory however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Bytes handled at a time (working arrays take about 50 times as much); a single longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Words:
    """Words of consecutive texts: ``doc`` holds each word's text number in the batch,
    ``hash`` its 64-bit hash; ``first`` .. ``last`` (exclusive) are the texts covered."""

    doc: np.ndarray
    hash: np.ndarray
    first: int
    last: int


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as make it unlike any column's name."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def separator_table(separators: bytes) -> np.ndarray:
    """A 256-entry table that is True for bytes that part words."""
    table = np.zeros(256, bool)
    table[np.frombuffer(separators, np.uint8)] = True
    return table


WHITE_SPACE = separator_table(b" \t\n\x0b\x0c\r")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as an index."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its texts; NULL is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES,
           most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Runs of at most ``most`` texts (first, last) that hold about ``size`` bytes each."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + most, n)
        yield first, last
        first = last


def _lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = _lower_table()


def hashed_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE,
                 lower: bool = True) -> Iterator[Words]:
    """Split each text into maximal runs of non-separator bytes and hash every word.

    ``lower`` folds A-Z to a-z; other letters stay as they are. Equal words have equal
    hashes in every batch and process.
    """
    data, offsets = text_bytes(column)
    values = _BYTE_VALUES[LOWER] if lower else _BYTE_VALUES.copy()
    values[separators] = 0
    powers = _powers(64)
    for first, last in blocks(offsets):
        block = data[offsets[first]:offsets[last]]
        edges = offsets[first:last + 1] - offsets[first]
        if not len(block):
            yield Words(np.zeros(0, np.int64), np.zeros(0, np.uint64), first, last)
            continue
        inside = ~separators[block]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cut = edges[:-1][edges[:-1] < len(block)]
        begins[cut] = inside[cut]
        starts = np.flatnonzero(begins)
        if not len(starts):
            yield Words(np.zeros(0, np.int64), np.zeros(0, np.uint64), first, last)
            continue
        lengths = np.diff(starts, append=len(block))
        place = np.arange(len(block)) - np.repeat(
            np.concatenate([[0], starts]), np.concatenate([[starts[0]], lengths]))
        if (longest := int(place.max()) + 1) > len(powers):
            powers = _powers(longest)
        sums = np.add.reduceat(values[block] * powers[place], starts)
        doc = np.searchsorted(edges, starts, "right") - 1 + first
        yield Words(doc, mix(sums), first, last)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _MULTIPLIER)
    out[0] = 1
    return np.multiply.accumulate(out)
