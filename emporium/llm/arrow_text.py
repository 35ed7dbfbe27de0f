"""Vectorised access to text columns of Arrow batches.

Texts are handled as the UTF-8 bytes Arrow already holds, in slices of about a
megabyte, so the working arrays of a task stay small however many rows a
batch has. A text longer than that is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_U64 = np.uint64
_ROOT = 0x9E3779B97F4A7C15
_INVERSE_ROOT = pow(_ROOT, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=_U64) * _U64(2) + _U64(1)
_POSITION_CODES = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=_U64) * _U64(2) + _U64(1)
_powers: dict[int, np.ndarray] = {}

# Space and the control characters from tab to carriage return.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_slices(
    column: pa.Array, slice_bytes: int = SLICE_BYTES,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets into them) per slice; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if n == 0:
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + n + 1]
    values = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        end = min(n, max(first + 1, end))
        yield first, end, values[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def _power_table(root: int, n: int) -> np.ndarray:
    table = _powers.get(root)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), root, _U64)
        table[0] = 1
        table = _powers[root] = np.multiply.accumulate(table)
    return table[:n]


def byte_range_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[begin:end] for many ranges.

    Each is a difference of two prefix sums, so the cost does not depend on lengths.
    """
    sums = np.zeros(len(data) + 1, _U64)
    np.cumsum(_BYTE_CODES[data] * _power_table(_ROOT, len(data)), out=sums[1:])
    return mix((sums[end] - sums[begin]) * _power_table(_INVERSE_ROOT, len(data) + 1)[begin])


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a slice begins and ends; words are split at ASCII white space and between texts."""
    n = len(data)
    inside = ~_IS_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    inner = offsets[:-1][offsets[:-1] < n]
    starts[inner] = inside[inner]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    stops[last] = inside[last]
    return np.flatnonzero(starts), np.flatnonzero(stops) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a slice, A-Z lower-cased.

    Returns the hashes and, per text, where its words start (one more entry
    than texts).
    """
    if not len(data):
        return np.zeros(0, _U64), np.zeros(len(offsets), np.int64)
    begin, end = word_ranges(data, offsets)
    return byte_range_hashes(_LOWER[data], begin, end), np.searchsorted(begin, offsets)


def shingle_sets(column: pa.Array, words: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, sorted distinct 64-bit shingle hashes) for every text of a column.

    A text with fewer than ``words`` words is one shingle of all its words; a
    NULL, empty or blank text has none.
    """
    for first, end, data, offsets in text_slices(column):
        hashes, at = word_hashes(data, offsets)
        counts = np.diff(at)
        padded = np.concatenate([hashes, np.zeros(words, _U64)])
        rolled = np.zeros(len(hashes), _U64)
        for j in range(words):
            rolled += padded[j : j + len(hashes)] * _POSITION_CODES[j]
        rolled = mix(rolled)
        for i in range(end - first):
            n = int(counts[i])
            if n >= words:
                yield first + i, np.unique(rolled[at[i] : at[i + 1] - words + 1])
            elif n:
                short = (hashes[at[i] : at[i + 1]] * _POSITION_CODES[:n]).sum(dtype=_U64) + _U64(n)
                yield first + i, mix(np.array([short], _U64))
            else:
                yield first + i, np.zeros(0, _U64)
