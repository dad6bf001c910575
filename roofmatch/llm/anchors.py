"""Anchors for fixed-length text windows, used as keys to group identical windows.

A window's anchor is its minimizer: the minimum hash of its shorter substrings. Identical windows have
the same anchor, and adjacent windows usually share one, so there are far fewer anchors than windows.
"""

from typing import NamedTuple

import numpy as np

from roofmatch.llm.blocks import TextBlock, group_start_mask, concat_ranges
from roofmatch.llm.hashing import GOLDEN_GAMMA, sliding_uint64, mix64

# Runs are split at every multiple of this offset within a text.
MAX_RUN_LENGTH = 4096


class AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor, with start offsets ``[first, end)`` within ``row``."""

    row: np.ndarray
    first: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(block: TextBlock, window: int, anchor_bytes: int) -> AnchorRuns:
    """Return anchor runs covering all windows, in order. Texts shorter than ``window`` have none."""
    if len(block.data) < window:
        return AnchorRuns(*np.empty((3, 0), np.int64), np.empty(0, np.uint64))
    minimizers = _sliding_minimum(
        _sliding_hashes(block.data, anchor_bytes), window - anchor_bytes + 1
    )
    n_windows = np.maximum(np.diff(block.offsets) - window + 1, 0)
    n_chunks = -(-n_windows // MAX_RUN_LENGTH)
    chunk_starts = np.repeat(
        block.offsets[:-1], n_chunks
    ) + MAX_RUN_LENGTH * concat_ranges(0 * n_chunks, n_chunks)
    is_run_start = group_start_mask(minimizers)
    is_run_start[chunk_starts] = True
    run_starts = np.flatnonzero(is_run_start)
    rows = block.rows_at(run_starts)
    first = run_starts - block.offsets[rows]
    end = np.minimum(
        first + np.diff(run_starts, append=len(minimizers)), n_windows[rows]
    )
    valid_idx = np.flatnonzero(first < end)
    return AnchorRuns(
        rows[valid_idx],
        first[valid_idx],
        end[valid_idx],
        mix64(minimizers[run_starts[valid_idx]]),
    )


def _sliding_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every full sliding window of ``length`` bytes."""
    words = (sliding_uint64(data) << max(64 - 8 * length, 0)) * GOLDEN_GAMMA
    words ^= words >> 32
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in (*range(0, length - 8, 8), max(length - 8, 0)):
        hashes += words[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
