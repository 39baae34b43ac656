"""Words of whole texts as flat NumPy arrays.

Map tasks receive Arrow batches of texts. Splitting each text into Python
strings costs far more than the work done on the words, so the functions here
mark word borders in the UTF-8 bytes of many texts at once and name every word
by a 64-bit code: a polynomial over its bytes, so equal words have equal codes
in every task, session and machine.

Texts are handled in slices of about ``SLICE_BYTES``; a longer text forms a
slice of its own and is never shortened. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BLOCK_BYTES = 1 << 18  # bytes whose word codes are worked out at once

_BYTE = np.arange(256, dtype=np.uint8)
# Words of white-space text: everything but space and the controls tab to carriage return.
SPACED = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))
# Words of letters and digits: ASCII letters and digits, and every non-ASCII character.
ALPHANUMERIC = (((_BYTE >= 0x30) & (_BYTE <= 0x39)) | ((_BYTE >= 0x41) & (_BYTE <= 0x5A))
                | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)) | (_BYTE >= 0x80))
_LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    values = np.asarray(values).astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..size of the base and of its inverse modulo 2**64, kept for the next slice."""
    if len(_powers["up"]) <= size:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size + 1, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"][:size + 1], _powers["down"][:size + 1]


class Rolling:
    """Codes of any stretch of a sequence of 64-bit symbols, each in constant time."""

    def __init__(self, symbols: np.ndarray):
        up, self._down = _power_tables(len(symbols))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[:-1], out=self._sums[1:])

    def code(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


class Words(NamedTuple):
    """Words of a slice of texts; ``first[r]:first[r + 1]`` are the words of text r."""

    data: np.ndarray    # UTF-8 bytes of all texts, lower-cased if asked
    bounds: np.ndarray  # text r is data[bounds[r]:bounds[r + 1]]
    start: np.ndarray   # byte where each word starts
    end: np.ndarray     # byte after each word
    row: np.ndarray     # text of each word
    first: np.ndarray
    code: np.ndarray    # 64-bit code of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def room(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return self.first[self.row + 1] - np.arange(len(self.row))


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows whose texts hold about ``limit`` bytes."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(sizes) - sizes) // limit
    cuts = np.flatnonzero(np.diff(group)) + 1
    for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(begin, end - begin)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a column and the bounds of each text; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def _word_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Code of each word; a long text is worked through in blocks, since this takes 50 bytes a byte."""
    code = np.zeros(len(start), np.uint64)
    cuts = [0, *(np.flatnonzero(np.diff(start // BLOCK_BYTES)) + 1), len(start)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a < b:
            low, high = start[a], end[b - 1]
            code[a:b] = Rolling(_BYTE_CODE[data[low:high]]).code(start[a:b] - low, end[a:b] - low)
    return mix(code + (end - start).astype(np.uint64))


def words(column: pa.Array, kind: np.ndarray = SPACED, lower: bool = False) -> Words:
    """All words of a column of texts: maximal runs of bytes of ``kind``."""
    data, bounds = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kind[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = ~inside
    ends[1:] &= inside[:-1]
    ends[0] = False
    border = bounds[1:-1]
    border = border[(border > 0) & (border < len(data))]
    begins[border] = inside[border]
    ends[border] |= inside[border - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    first = np.searchsorted(start, bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return Words(data, bounds, start, end, row, first, _word_codes(data, start, end))


def per_row(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each text's stretch."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def covered(size: int, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Flags of the positions inside at least one stretch [start, start + length)."""
    change = np.bincount(start, minlength=size + 1) - np.bincount(start + length, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags of the keys that occur more than once."""
    if not len(keys):
        return np.zeros(0, bool)
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found
