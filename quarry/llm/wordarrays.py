"""Words of whole Arrow text columns as NumPy arrays: where they stand and what they hash to.

Texts are handled as the UTF-8 bytes that Arrow holds, in blocks of bounded size, without a Python
object per word. A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    v = values.astype(np.uint64)
    v ^= v >> np.uint64(33)
    v *= np.uint64(0xFF51AFD7ED558CCD)
    v ^= v >> np.uint64(33)
    v *= np.uint64(0xC4CEB9FE1A85EC53)
    v ^= v >> np.uint64(33)
    return v


# A fixed random number for every byte. In the first table a capital from A to Z has that of its small letter.
_BYTE_CODES = mix(_LOWER.astype(np.uint64) + np.uint64(0x51_7C_C1_B7))
_EXACT_CODES = mix(np.arange(256, dtype=np.uint64) + np.uint64(0x51_7C_C1_B7))


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    up, down = np.full(count, _BASE, np.uint64), np.full(count, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up, out=up), np.multiply.accumulate(down, out=down)


@dataclass
class TextBlock:
    """Neighbouring texts: row ``first_row + i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of about ``block_bytes``; a longer text is a block of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and offsets[-1] else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), row + 60_000, len(column))
        yield TextBlock(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


class Words:
    """The words of a block: ``start`` and ``end`` in bytes, and ``row`` within the block.

    Hashes ignore the case of A to Z unless ``fold_case`` is false.
    """

    def __init__(self, block: TextBlock, fold_case: bool = True):
        data = block.data
        inside = np.zeros(len(data) + 2, bool)
        np.logical_not(_IS_SPACE[data], out=inside[1:-1])
        cut = np.zeros(len(data) + 1, bool)
        cut[block.offsets] = True
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        self.row = np.searchsorted(block.offsets, self.start, "right") - 1
        self._data, self._codes = data, _BYTE_CODES if fold_case else _EXACT_CODES
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the bytes from each start to its end."""
        size = len(self._data)  # no end is larger, so starts are below the next power of two
        up, down = _powers(1 << max(20, size.bit_length()))
        if self._sums is None:
            self._sums = np.zeros(size + 1, np.uint64)
            np.cumsum(self._codes[self._data] * up[:size], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * down[start] + (end - start).astype(np.uint64))

    def all_hashes(self) -> np.ndarray:
        return self.hashes(self.start, self.end)
