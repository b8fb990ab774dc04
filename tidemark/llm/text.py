"""Vectorised word access to Arrow text columns.

A word is a run of bytes other than space and the control characters tab to carriage return;
A to Z are folded to lower case before hashing. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once, of which the arrays take up to a hundred times as much; a longer single text is a slice of its own.
SLICE_BYTES = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_CODE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each row's bounds in them; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``size`` bytes of text each."""
    if not batch.num_rows:
        return
    sizes = pc.binary_length(batch.column(batch.schema.get_field_index(column))).fill_null(0)
    bounds = np.r_[0, np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)]
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + 30_000)
        yield batch.slice(first, last - first)
        first = last


class Words(NamedTuple):
    doc: np.ndarray  # row of each word
    start: np.ndarray  # first byte
    end: np.ndarray  # byte after the last
    first: np.ndarray  # per row, its first word's index; one more entry closes the last row


def words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """All words of all rows in order; no word crosses a row's bounds."""
    inside = np.empty(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_not(SPACE[data], out=inside[1:-1])
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = bounds[(bounds > 0) & (bounds < len(data))]
    cut = cut[inside[cut] & inside[cut + 1]]  # a row's last word touches the next row's first
    starts[cut] = ends[cut] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    first = np.searchsorted(start, bounds)
    return Words(np.repeat(np.arange(len(bounds) - 1), np.diff(first)), start, end, first)


def prefix_hashes(data: np.ndarray, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Sums and inverse powers from which the hash of any span follows; ``fold`` lower-cases."""
    n = len(data)
    power = np.full(n + 1, MULTIPLIER)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((BYTE_CODE[LOWER] if fold else BYTE_CODE)[data] * power[:-1], out=total[1:])
    power.fill(_INVERSE)
    power[0] = 1
    return total, np.multiply.accumulate(power, out=power)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each span's bytes, equal wherever the span stands."""
    total, inverse = prefix_hashes(data, fold)
    # Dividing by the power at the start makes the hash independent of the position.
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def word_hashes(data: np.ndarray, w: Words, fold: bool = True) -> np.ndarray:
    return span_hashes(data, w.start, w.end, fold)


_PLACE = np.random.default_rng(5).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's runs of ``width`` words as (row, 64-bit hash).

    A row with fewer words gives its whole sequence as one shingle; a row without words none.
    """
    counts = np.diff(first)
    runs = max(len(hashes) - width + 1, 0)
    total = np.zeros(runs, np.uint64)
    for k in range(width):
        total += hashes[k : k + runs] * _PLACE[k]
    row = np.repeat(np.arange(len(counts)), counts)
    whole = row[:runs] == row[width - 1 :]
    rows, values = [row[:runs][whole]], [total[whole]]
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        at = first[:-1][short]
        value = np.full(len(short), n, np.uint64) * _PLACE[63]
        for k in range(n):
            value += hashes[at + k] * _PLACE[k]
        rows.append(short)
        values.append(value)
    return np.concatenate(rows), mix(np.concatenate(values))


def row_sets(rows: np.ndarray, values: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each row, sorted, as (values cut to 48 bits, bounds per row).

    Rows are told apart in the upper 16 bits, so that one plain sort serves all of them.
    """
    keys = (rows.astype(np.uint64) << np.uint64(48)) | (values >> np.uint64(16))
    keys.sort()
    if len(keys):
        keys = keys[np.r_[True, keys[1:] != keys[:-1]]]
    bounds = np.searchsorted(keys, np.arange(n_rows + 1, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), bounds


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each row's values."""
    total = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
