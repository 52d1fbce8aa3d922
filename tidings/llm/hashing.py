"""Vectorised word and n-gram hashes over Arrow string columns.

A column's texts lie end to end in one byte buffer, so splitting into words and
hashing every word takes a handful of NumPy passes over that buffer instead of
a Python loop over words.  Hashes are Karp-Rabin sums modulo 2**64 over random
byte values, finished by a bit mixer: equal byte strings always agree, and two
different ones agree with a probability near 2**-64.

Long columns are cut into slices of about ``SLICE_BYTES`` between texts, never
inside one, which bounds memory at roughly forty times the longest text or the
slice, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

U64 = np.uint64
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(0, 1 << 63, 256, dtype=np.uint64) * U64(2) + U64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM_BASE = U64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}

#: The white space that separates words: blank, and tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Everything in ASCII but letters and digits, for matching that ignores punctuation.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), U64(base))
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class Texts:
    """A slice of a string column: its bytes and where each text starts.  Null counts as empty."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower_ascii(self) -> Texts:
        return Texts(_LOWER[self.data], self.offsets)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for the bytes of each span."""
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * _power_table(_BASE, len(self.data))[: len(self.data)], out=self._sums[1:])
        shift = _power_table(_INVERSE, len(self.data) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))

    def spans(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, text number) of every maximal run of bytes that ``separator`` does not flag."""
        inside = ~separator[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, self.text_of(starts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1


def texts_of(column: pa.Array) -> Iterator[tuple[int, Texts]]:
    """The column in slices: (number of the first row, texts)."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def grams(words: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and the number of the word each starts at."""
    size = len(words) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = total * _GRAM_BASE + words[k : k + size]
    at = np.flatnonzero(text[:size] == text[n - 1 :])
    return mix(total[at]), at


def per_text(flags_or_counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums over each text of a value given for every byte."""
    sums = np.zeros(len(flags_or_counts) + 1, np.int64)
    np.cumsum(flags_or_counts, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags the keys that occur more than once."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    flags = np.zeros(len(keys), bool)
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    return flags
