"""Vectorized 64-bit hash functions that are deterministic across processes."""

import numpy as np

from roofmatch.llm.blocks import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span ``data[start:end]``."""
    n_chunks = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, n_chunks) + 8 * concat_ranges(
        np.zeros_like(starts), n_chunks
    )
    bytes_left = (np.repeat(ends, n_chunks) - chunk_starts).view(np.uint64)
    chunks = sliding_uint64(data)[chunk_starts] << (64 - 8 * np.minimum(bytes_left, 8))
    prefix_sums = np.cumulative_sum(
        mix64(mix64(chunks) + bytes_left * GOLDEN_GAMMA), include_initial=True
    )
    return np.diff(prefix_sums[lengths_to_offsets(n_chunks)])
