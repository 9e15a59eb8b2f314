"""Hashing the words of Arrow text columns with numpy, a batch of texts at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.  These six are ASCII, so cutting the UTF-8 bytes is exact.
Word and window hashes are polynomials over the whole batch's prefix sums, taken
modulo 2**64, so their cost doesn't depend on a word's or window's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
MIX = np.uint64(0xD6E8FEB86659FD93)
# Texts are hashed in pieces of about this many bytes, which stay in the processor's cache.
PIECE_BYTES = 1 << 19

_powers: dict[int, np.ndarray] = {}


def _power_table(factor: int, size: int) -> np.ndarray:
    """factor**0, factor**1, ... modulo 2**64, at least ``size`` of them."""
    table = _powers.get(factor)
    if table is None or len(table) < size:
        steps = np.full(1 << max(size - 1, 1).bit_length(), factor, np.uint64)
        steps[0] = 1
        table = _powers[factor] = np.multiply.accumulate(steps)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values *= MIX
    return values ^ (values >> np.uint64(29))


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each span that depends only on those values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(BASE, len(values))[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(INVERSE, len(values) + 1)[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's start in them; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0]: starts[-1]], starts - starts[0]


@dataclass
class Words:
    """The words of some texts: hashes, byte spans, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def of(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text]: self.offsets[text + 1]]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``length`` words inside one text, and each run's first word."""
        count = len(self.hashes) - length + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        last = np.repeat(self.offsets[1:], np.diff(self.offsets))
        first = np.flatnonzero(np.arange(count) + length <= last[:count])
        return _span_hashes(self.hashes, first, first + length), first


def cut(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray, fold_case: bool = False) -> Words:
    """Cut texts into runs of bytes of one non-zero kind; ``kinds`` maps a byte to its kind."""
    size = len(data)
    if not size:
        return Words(np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 2, np.zeros(len(offsets), np.int64))
    kind = kinds[data]
    change = np.ones(size + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:size])
    change[offsets] = True
    edges = np.flatnonzero(change)
    inside = kind[edges[:-1]] != 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    if fold_case:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    hashes = _span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


WORD_KINDS = np.ones(256, np.uint8)
WORD_KINDS[[32, 9, 10, 11, 12, 13]] = 0


def pieces(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about PIECE_BYTES together, a longer text alone."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def hashed_words(column: pa.Array, fold_case: bool = False,
                 kinds: np.ndarray = WORD_KINDS) -> Iterator[tuple[int, int, Words]]:
    """The words of a text column, a range of texts at a time: first text, end, words."""
    data, offsets = text_bytes(column)
    for first, last in pieces(offsets):
        begin, end = offsets[first], offsets[last]
        yield first, last, cut(data[begin:end], offsets[first: last + 1] - begin, kinds, fold_case)
