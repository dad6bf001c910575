"""Text blocks stored as flat byte arrays for vectorized processing with NumPy."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
# Small enough that arrays with one element per byte fit in the CPU cache.
CACHE_BLOCK_BYTES = 1 << 17


@dataclass(frozen=True)
class TextBlock:
    """Concatenated UTF-8 texts, where text ``i`` is ``data[offsets[i] : offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Build a block from an Arrow string or binary array, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def translated(self, table: bytes) -> Self:
        """Return a new block with every byte mapped through a 256-entry translation table."""
        return TextBlock(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of True runs in ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of each byte position. Positions must be in ascending order."""
        return np.repeat(
            np.arange(len(self)), np.diff(positions.searchsorted(self.offsets))
        )

    def to_arrow(self) -> pa.Array:
        """Convert the block to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def chunk_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices whose offsets span at most ``max_size``. An oversized row gets its own."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(offsets.searchsorted(int(offsets[start]) + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, TextBlock]]:
    """Yield ``(row_slice, block)`` pairs of about ``block_bytes`` each, never splitting a text."""
    full_block = TextBlock.of(texts)
    for row_slice in chunk_slices(full_block.offsets, block_bytes):
        offsets = full_block.offsets[row_slice.start : row_slice.stop + 1]
        yield row_slice, TextBlock(
            full_block.data[offsets[0] : offsets[-1]], offsets - offsets[0]
        )


def make_normalization_table(separators: bytes) -> bytes:
    """Build a table for ``translated`` that lowercases A-Z and maps separators to spaces."""
    return bytes(
        32 if byte in separators else byte for byte in bytes(range(256)).lower()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_group_start = np.ones(len(columns[0]), bool)
    is_group_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_group_start


def list_array_from_offsets(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
