"""Words of many texts at once, as NumPy arrays of offsets and 64-bit keys.

Texts come as an Arrow string column. Word patterns that exclude only ASCII
characters can be matched on UTF-8 bytes, since every byte of a multi-byte
character is above 0x7F. Equal words get equal keys; different words share a
key with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in chunks of about this many bytes, so arrays stay in the CPU cache.
CHUNK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


class Words(NamedTuple):
    """Words of consecutive texts: those of text i are first[i] up to first[i + 1]."""

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Keys of ordered pairs of keys."""
    return mix(a * _ODD + b)


def byte_values(separators: bytes, lower: bool = False) -> np.ndarray:
    """A number for each byte value: 0 for separators, else one that identifies the (lower-cased) byte."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD) | np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


#: Every byte counts.
ALL_BYTES = byte_values(b"")
#: White space ends a word: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACED = byte_values(b" \t\n\v\f\r")
SPACED_LOWER = byte_values(b" \t\n\v\f\r", lower=True)
#: Only ASCII letters, digits and characters beyond ASCII make words.
ALPHANUMERIC_LOWER = byte_values(
    bytes(b for b in range(128) if not chr(b).isalnum()), lower=True
)

_powers = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(steps)
    return known


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets.astype(np.int64)


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``size`` bytes together; a longer text stands alone."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + size, side="right")) - 1
        hi = min(max(hi, lo + 1), n)
        yield lo, hi
        lo = hi


def span_keys(value: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Keys of spans of byte values; equal spans have equal keys wherever they stand."""
    n = len(value)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(value * _power_table(_ODD, n)[:n], out=total[1:])
    return mix((total[end] - total[start]) * _power_table(_INVERSE, n + 1)[start])


def find_words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> Words:
    """Words of the texts between the offsets, ``values`` telling separators from word bytes."""
    base = offsets[0]
    data, bounds = data[base : offsets[-1]], offsets - base
    n = len(data)
    value = values[data]
    inside = value != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < n]
    begins[heads] = inside[heads]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    tails = bounds[1:][bounds[1:] > bounds[:-1]] - 1
    ends[tails] = inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, np.searchsorted(start, bounds), start, end, span_keys(value, start, end))


def column_words(column: pa.Array, values: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """For each chunk of a column: its range of rows and their words."""
    data, offsets = text_bytes(column)
    for lo, hi in chunks(offsets):
        yield lo, hi, find_words(data, offsets[lo : hi + 1], values)


def window_keys(key: np.ndarray, length: int) -> np.ndarray:
    """Keys of all windows of ``length`` consecutive words, each made of two shorter windows."""
    if length == 1:
        return key
    half = (length + 1) // 2
    part = window_keys(key, half)
    return pair_keys(part[: len(key) - length + 1], part[length - half :])
