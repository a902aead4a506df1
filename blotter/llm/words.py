"""Words of whole Arrow text columns as 64-bit hashes, without a Python string per word.

Both kinds of word end only at ASCII bytes, so words are found on the UTF-8
bytes of many texts at once. A word's hash is a polynomial of random byte
values modulo 2**64, passed through a mixing function; two different words or
n-grams agree by chance about once in 10**19 pairs. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
BLOCK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15

_random = np.random.default_rng(20240229)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
#: The same values, with A-Z standing for a-z.
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]

#: Bytes of words that white space separates.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words made of digits, letters and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


class Texts(NamedTuple):
    """Consecutive rows of a column: row i holds data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of some texts in order: text i has the words bounds[i]:bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in slices of about ``max_bytes``; a longer text has a slice of its own."""
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, for exponents below ``size``."""
    if len(_tables[0]) < size:
        for i, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            factors = np.full(max(size, BLOCK_BYTES), base, np.uint64)
            factors[0] = 1
            _tables[i] = np.cumprod(factors)
    return _tables


def find_words(texts: Texts, word_bytes: np.ndarray, values: np.ndarray = BYTE_VALUES) -> Words:
    """All words of ``texts``: runs of ``word_bytes`` that stay inside one text."""
    inside = word_bytes[texts.data]
    edges = texts.offsets[:-1][texts.offsets[:-1] < len(inside)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    before = edges[edges > 0] - 1
    stops[before] = inside[before]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets), word_hashes(texts.data, starts, ends, values))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One hash for each stretch of bytes; the stretches are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, "right")))
        low, high = starts[first], ends[last - 1]
        power, inverse = _powers(int(high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * power[:high - low], out=sums[1:])
        begin, end = starts[first:last] - low, ends[first:last] - low
        out[first:last] = mix((sums[end] - sums[begin]) * inverse[begin])
        first = last
    return out


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` consecutive word hashes, by its first word."""
    size = max(0, len(hashes) - n + 1)
    out = hashes[:size].copy()
    for shift in range(1, n):
        out *= np.uint64(BASE)
        out += hashes[shift:shift + size]
    return mix(out + np.uint64(n))


def text_of_word(bounds: np.ndarray) -> np.ndarray:
    """The index of the text that each word belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def covered(size: int, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Which of ``size`` words lie in a window that begins in ``starts`` and has ``length`` words."""
    opened = np.bincount(starts, minlength=size + 1)
    closed = np.bincount(starts + length, minlength=size + 1)
    return np.cumsum(opened - closed)[:size] > 0
