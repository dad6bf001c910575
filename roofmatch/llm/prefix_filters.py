"""Candidate pair filtering and verification for one tile of a similarity join."""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from operator import and_

import numpy as np
import pyarrow as pa

from roofmatch.llm.hashing import mix64

PAIR_SCHEMA = "u bigint, v bigint, n_common bigint, n_either bigint"
MEMBER_SCHEMA = """doc_id bigint, pivot bigint, n_blocks bigint, size bigint, n_shared bigint,
    prefix array<int>, component bigint, in_core boolean"""


def find_similar_pairs(tile: pa.Table, percent: int, n_orders: int) -> pa.Table:
    """Return the pairs in a tile that meet the Jaccard threshold, as ``PAIR_SCHEMA`` rows."""
    shingle_sets = _to_numpy_arrays(tile["shingles"])
    ids = tile["doc_id"].to_pylist()
    pairs = []
    for i, candidates in enumerate(
        _candidate_bitmasks(tile, shingle_sets, percent, n_orders)
    ):
        while candidates:
            j = candidates.bit_length() - 1
            candidates ^= 1 << j
            n_common, n_either = _overlap(shingle_sets[i], shingle_sets[j])
            if 100 * n_common >= percent * n_either:
                pairs.append((*sorted((ids[i], ids[j])), n_common, n_either))
    columns = np.array(pairs, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), names=["u", "v", "n_common", "n_either"])


def find_connected_components(tile: pa.Table, percent: int, n_orders: int) -> pa.Table:
    """Return a tile's ``MEMBER_SCHEMA`` rows, with a representative ID as each ``component``.

    Pairs already known to be connected, through their input ``component`` or the edges found so
    far, are skipped. ``in_core`` marks sets connected to the largest component of block 0, which is
    the same in every tile containing that block.
    """
    tile = tile.sort_by([("block", "ascending"), ("doc_id", "ascending")])
    shingle_sets = _to_numpy_arrays(tile["shingles"])
    labels = tile["component"].to_numpy().copy()
    first_block_size = np.count_nonzero(tile["block"].to_numpy() == 0)
    core_index = 0
    for i, candidates in enumerate(
        _candidate_bitmasks(tile, shingle_sets, percent, n_orders)
    ):
        candidates &= _to_bitmask(labels != labels[i])
        while candidates:
            j = candidates.bit_length() - 1
            candidates ^= 1 << j
            n_common, n_either = _overlap(shingle_sets[i], shingle_sets[j])
            if 100 * n_common >= percent * n_either:
                labels[labels == labels[i]] = labels[j]
                candidates &= _to_bitmask(labels != labels[i])
        if i + 1 == first_block_size:
            _, first_indices, sizes = np.unique(
                labels[:first_block_size], return_index=True, return_counts=True
            )
            core_index = first_indices[sizes.argmax()]
    in_core = (labels == labels[core_index]) & (first_block_size > 0)
    labels[in_core] = tile["doc_id"][core_index].as_py()
    members = tile.select(["doc_id", "pivot", "n_blocks", "size", "n_shared", "prefix"])
    return members.append_column("component", [labels]).append_column(
        "in_core", [in_core]
    )


def _candidate_bitmasks(
    tile: pa.Table, shingle_sets: list, percent: int, n_orders: int
) -> Iterator[int]:
    """For each set, yield a bitmask of the earlier sets that pass all filters.

    Candidates must pass the size filter, and their prefixes must share a shingle under each of
    ``n_orders`` orderings: the one used for ``prefix``, plus pseudo-random ones. Sets with the same
    non-null ``side`` are not compared.
    """
    filters = [
        _size_filter_bitmasks(tile, percent),
        _prefix_filter_bitmasks(_to_numpy_arrays(tile["prefix"])),
    ]
    filters += [
        _prefix_filter_bitmasks(_random_prefixes(shingle_sets, order, percent))
        for order in range(1, n_orders)
    ]
    return (reduce(and_, masks) for masks in zip(*filters))


def _to_numpy_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    column = column.combine_chunks()
    values = column.values.to_numpy()
    values = values.view(f"u{values.itemsize}")
    return [values[start:end] for start, end in pairwise(column.offsets.to_pylist())]


def _to_bitmask(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little"), "little")


def _size_filter_bitmasks(tile: pa.Table, percent: int) -> Iterator[int]:
    """For each set, yield a bitmask of sets on other sides whose overlap could be large enough."""
    sizes, shared_counts, sides = (
        tile[name].to_numpy() for name in ("size", "n_shared", "side")
    )
    for size, n_shared, side in zip(sizes, shared_counts, sides):
        can_meet_threshold = np.minimum(shared_counts, n_shared) * (
            100 + percent
        ) >= percent * (sizes + size)
        # A null side is NaN here, so it compares unequal to every side.
        yield _to_bitmask(can_meet_threshold & (sides != side))


def _random_prefixes(
    shingle_sets: list[np.ndarray], order: int, percent: int
) -> Iterator[np.ndarray]:
    """Yield each set's prefix under the ordering: one more shingle than a similar set can lack."""
    for shingles in shingle_sets:
        max_missing = len(shingles) * (100 - percent) // 100
        yield np.partition(mix64(shingles + order), max_missing)[: max_missing + 1]


def _prefix_filter_bitmasks(prefixes: Iterable[np.ndarray]) -> Iterator[int]:
    """For each prefix, yield a bitmask of the earlier prefixes that share a shingle with it."""
    inverted_index: dict[int, int] = {}
    for i, prefix in enumerate(prefixes):
        current_bit, candidates = 1 << i, 0
        for shingle in prefix.tolist():
            postings = inverted_index.get(shingle, 0)
            candidates |= postings
            inverted_index[shingle] = (
                postings | current_bit if postings else current_bit
            )
        yield candidates


def _overlap(first: np.ndarray, second: np.ndarray) -> tuple[int, int]:
    """Return the intersection and union sizes of two sorted sets."""
    merged = np.concatenate([first, second])
    merged.sort(kind="stable")
    n_common = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return n_common, len(merged) - n_common
