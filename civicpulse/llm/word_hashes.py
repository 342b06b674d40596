"""64-bit hashes of the words and word shingles of whole Arrow columns, without a loop over words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
SPACES = b" \t\n\v\f\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def byte_values(separators: bytes = SPACES, lower: bool = True) -> np.ndarray:
    """A value for each byte: 0 for separators, the same for A-Z as for a-z if ``lower``."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(CHUNK_BYTES, BASE, np.uint64), np.full(CHUNK_BYTES, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _hashed(data: np.ndarray, rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``data``, and for each row start the number of words before it."""
    own = values[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = own != 0
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cut = rows[(rows > 0) & (rows < len(data))]
    starts[cut] = inside[cut + 1]
    ends[cut - 1] = inside[cut]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = _powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(own * up[: len(data)], out=sums[1:])
    return mix((sums[last] - sums[first]) * down[first]), np.searchsorted(first, rows)


def _long_word(data: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, int]:
    """Hash and length of the word that ``data`` starts with, added up piece by piece."""
    up, _ = _powers()
    total, length = 0, 0
    while length < len(data):
        own = values[data[length : length + CHUNK_BYTES]]
        gaps = np.flatnonzero(own == 0)
        n = int(gaps[0]) if len(gaps) else len(own)
        total += int((own[:n] * up[:n]).sum()) * pow(BASE, length, 1 << 64)
        length += n
        if len(gaps):
            break
    return mix(np.array([total % (1 << 64)], np.uint64)), length


def word_hashes(column: pa.Array, values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of rows: (first row, bounds of each row's words, word hashes).

    ``values`` comes from ``byte_values``.  A null counts as an empty text.  A text of over
    ``CHUNK_BYTES`` is hashed piece by piece, cut between words, so the memory needed for it is that
    of its word hashes.  A word of any length has one hash.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        if end > row:
            at = offsets[row : end + 1] - offsets[row]
            hashes, bounds = _hashed(data[offsets[row] : offsets[end]], at, values)
            yield row, bounds, hashes
        else:
            end, parts, start, stop = row + 1, [], int(offsets[row]), int(offsets[row + 1])
            while start < stop:
                piece = data[start : min(stop, start + CHUNK_BYTES)]
                if start + len(piece) < stop:
                    gaps = np.flatnonzero(values[piece] == 0)
                    if not len(gaps):
                        own, length = _long_word(data[start:stop], values)
                        parts.append(own)
                        start += length
                        continue
                    piece = piece[: int(gaps[-1]) + 1]
                parts.append(_hashed(piece, np.zeros(1, np.int64), values)[0])
                start += len(piece)
            hashes = np.concatenate(parts)
            yield row, np.array([0, len(hashes)]), hashes
        row = end


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the last words have none."""
    n = max(0, len(hashes) - size + 1)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(BASE) + hashes[k : k + n]
    return mix(out)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each row its distinct shingles of ``size`` words, A-Z in lower case, as sorted hashes.

    A text of fewer words has one shingle, the whole sequence; a text without words has none.
    """
    for _, bounds, hashes in word_hashes(column, byte_values()):
        every = runs(hashes, size)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= size:
                own = np.sort(every[a : b - size + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            else:
                yield runs(hashes[a:b], b - a) if b > a else hashes[:0]
