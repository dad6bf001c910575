"""External-memory suffix array and LCP construction by induced sorting with priority queues.

This follows eSAIS (Bingmann, Fischer and Osipov, 2013). An *LMS* (leftmost S-type) suffix is smaller
than both of its neighbours in the text. Once the LMS suffixes are sorted, an ascending pass pops
each suffix from a queue and pushes the preceding suffix if it is larger (L-type), and a descending
pass does the same for smaller ones (S-type). The LMS suffixes are sorted by naming the LMS
substrings with the same two passes, then recursively sorting the suffixes of the reduced text.

A queued tuple has the priority ``key, name`` and the payload ``position, LCP``. Its key is twice
its first symbol, plus one for the seeds that a pass starts with. Its name is the rank of the suffix
that induced it, and its LCP (longest common prefix) is with the tuple whose name is one less.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from roofmatch.llm.blocks import group_start_mask
from roofmatch.llm.external_memory import ArraySpool, SpillWorkspace, Workspace

# Bytes of padding required after a text, because symbols are compared a machine word at a time.
PADDING = 16

_NAME_BITS, _PREFIX_BITS = 31, 16
_LAST_NAME = (1 << _NAME_BITS) - 1
MAX_PREFIX = (1 << _PREFIX_BITS) - 1
# With this many pops per pass, few suffixes are induced into the block currently being processed.
_POPS_PER_PASS = 32
_MIN_POP_SIZE = 8192


class _RankedSuffixes(NamedTuple):
    """A block of suffixes in pass order, each with its LCP with the previous suffix in that order.

    ``keys_before`` holds the keys of the suffixes that start one symbol earlier, or -1 if none.
    """

    keys: np.ndarray
    keys_before: np.ndarray
    names: np.ndarray
    positions: np.ndarray
    common: np.ndarray


def iter_suffix_array(
    text: np.ndarray, length: int, limit: int, space: Workspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array of ``text[:length]`` in blocks, in descending suffix order.

    Each block holds the positions and their LCPs with the previous suffix, capped at ``limit``.
    """
    if length >= _LAST_NAME or not 0 < limit <= MAX_PREFIX:
        raise ValueError("positions must fit in 31 bits, and common prefixes in 16")
    if length:
        for block in _RecursionLevel(text, length, 256, limit, space).sort():
            yield block.positions, block.common


class _RecursionLevel:
    """One level of the recursion: a text over an alphabet of size ``n_symbols``."""

    def __init__(
        self,
        text: np.ndarray,
        length: int,
        n_symbols: int,
        limit: int,
        space: Workspace,
    ):
        self._text = text
        self._length = length
        self._n_symbols = n_symbols
        self._limit, self._space = limit, space
        self._words = np.ndarray(text.nbytes // 8, "<u8", text)
        self._pop = min(max(length // _POPS_PER_PASS, _MIN_POP_SIZE), space.block_items)

    def sort(self) -> Iterator[_RankedSuffixes]:
        """Return all suffixes in descending order, block by block."""
        lms_positions = self._valleys()
        seeds = self._queue()
        names, n_names = self._name(lms_positions)
        if n_names == len(lms_positions):
            for chunk in self._slices(len(lms_positions)):
                order = names[chunk].argsort()
                positions = lms_positions[chunk][order]
                keys = self._keys(positions, descending=False) + 1
                seeds.push(
                    keys << _NAME_BITS | names[chunk][order], positions << _PREFIX_BITS
                )
        else:
            next_level = _RecursionLevel(
                names, len(lms_positions), n_names, (self._limit + 1) // 2, self._space
            )
            for *_, ranks, indices, reduced_lcp in next_level.sort():
                positions = lms_positions[indices]
                lcp = (
                    lms_positions[
                        np.minimum(indices + reduced_lcp, len(lms_positions) - 1)
                    ]
                    - positions
                )
                keys = self._keys(positions, descending=False) + 1
                seeds.push(
                    *_to_reverse_pass_seeds(
                        keys, ranks, positions, np.minimum(lcp, self._limit)
                    )
                )
        return self._both_passes(seeds, self._limit)

    def _queue(self) -> ArraySpool:
        return ArraySpool(self._space, self._length)

    def _slices(self, length: int) -> Iterator[slice]:
        step = self._space.block_items
        return (
            slice(start, min(start + step, length)) for start in range(0, length, step)
        )

    def _keys(self, positions: np.ndarray, descending: bool) -> np.ndarray:
        symbols = self._text.take(positions)
        return np.int64(2) * (self._n_symbols - 1 - symbols if descending else symbols)

    def _keys_before(self, positions: np.ndarray, descending: bool) -> np.ndarray:
        keys = self._keys(positions - 1, descending)
        keys[positions == 0] = -1
        return keys

    def _stable_order(self, keys: np.ndarray) -> np.ndarray:
        if self._n_symbols <= 256:
            return (keys >> 1).astype(np.uint8).argsort(kind="stable")
        return np.sort(keys << _NAME_BITS | np.arange(len(keys))) & _LAST_NAME

    def _valleys(self) -> np.ndarray:
        """Find the LMS positions, where the symbol decreases and the next change is an increase."""
        lms_positions = SpillWorkspace(np.int64)
        last_change = np.empty(0, np.int64)
        for chunk in self._slices(self._length - 1):
            differs = self._text[chunk] != self._text[chunk.start + 1 : chunk.stop + 1]
            change_positions = np.append(
                last_change, np.flatnonzero(differs) + chunk.start + 1
            )
            is_increase = self._text.take(change_positions) > self._text.take(
                change_positions - 1
            )
            lms_positions.append(
                change_positions[:-1][~is_increase[:-1] & is_increase[1:]]
            )
            last_change = change_positions[-1:]
        return lms_positions.finish()

    def _name(self, lms_positions: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring and the number of distinct ranks."""
        seeds = self._queue()
        for chunk in self._slices(len(lms_positions)):
            keys = self._keys(lms_positions[chunk], descending=False) + 1
            order = self._stable_order(keys)
            seeds.push(
                keys[order] << _NAME_BITS, lms_positions[chunk][order] << _PREFIX_BITS
            )
        # LMS positions are never adjacent, so position // 2 is a unique index.
        descending_ranks = self._space.zeros(self._length // 2 + 1, np.int32)
        n_names, last_name = 0, -1
        for keys, keys_before, names, positions, _ in self._both_passes(seeds, limit=0):
            if len(
                lms_indices := np.flatnonzero(
                    (keys_before < keys) & (keys_before >= 0) & (keys & 1 == 0)
                )
            ):
                ranks = n_names + np.cumsum(
                    np.diff(names[lms_indices], prepend=last_name) > 0
                )
                descending_ranks[positions[lms_indices] >> 1] = ranks
                n_names = int(ranks[-1])
                last_name = names[lms_indices[-1]]
        reduced_text = self._space.zeros(len(lms_positions) + PADDING, np.int32)
        for chunk in self._slices(len(lms_positions)):
            reduced_text[chunk] = n_names - descending_ranks[lms_positions[chunk] >> 1]
        return reduced_text, n_names

    def _both_passes(
        self, ascending_queue: ArraySpool, limit: int
    ) -> Iterator[_RankedSuffixes]:
        # The empty suffix sorts first and induces the last suffix of the text.
        last_position = np.array([self._length - 1])
        ascending_queue.push(
            self._keys(last_position, descending=False) << _NAME_BITS,
            last_position << _PREFIX_BITS,
        )
        descending_queue = self._queue()
        for keys, keys_before, *fields in self._induce(
            ascending_queue, limit, descending=False
        ):
            # When naming, keep only the suffixes that will induce another in the descending pass.
            seed_indices = np.flatnonzero(
                (keys & 1 == 0) & ((keys_before < keys) | (limit > 0))
            )
            keys = 2 * self._n_symbols - 1 - keys[seed_indices]
            descending_queue.push(
                *_to_reverse_pass_seeds(
                    keys, *(field[seed_indices] for field in fields)
                )
            )
        return self._induce(descending_queue, limit, descending=True)

    def _induce(
        self, queue: ArraySpool, limit: int, descending: bool
    ) -> Iterator[_RankedSuffixes]:
        """Run one induced sorting pass. Tuples with equal priority get the same name."""
        last_name = 0
        last_priority = -2
        last_position = self._length
        while queue:
            priorities, payloads, keys_before, is_new_rank = self._next_block(
                queue, descending
            )
            keys = priorities >> _NAME_BITS
            positions = payloads >> _PREFIX_BITS
            is_new_rank[0] = priorities[0] != last_priority
            names = last_name + is_new_rank.cumsum()
            lcp = payloads & MAX_PREFIX
            if limit:
                # The queued LCP is valid if the neighbour is unchanged (a lower bound for LMS seeds).
                lcp *= np.diff(priorities, prepend=last_priority) == 1
                is_lms = not descending and keys & 1 == 1
                to_extend = np.flatnonzero((lcp == 0) | is_lms)
                neighbours = np.append(last_position, positions[:-1])[to_extend]
                lcp[to_extend] = self._extended(
                    positions[to_extend], neighbours, lcp[to_extend]
                )
            yield _RankedSuffixes(keys, keys_before, names, positions, lcp)

            deferred = np.flatnonzero(keys_before >= keys[-1])
            deferred = deferred[self._stable_order(keys_before[deferred])]
            queue.push(
                keys_before[deferred] << _NAME_BITS | names[deferred],
                (positions[deferred] - 1) << _PREFIX_BITS
                | np.minimum(lcp[deferred] + 1, limit),
            )
            last_name = names[-1]
            last_priority = priorities[-1]
            last_position = positions[-1]

    def _next_block(
        self, queue: ArraySpool, descending: bool
    ) -> tuple[np.ndarray, ...]:
        """Pop the smallest tuples and merge in all suffixes they induce below their last key.

        Return sorted priorities, payloads, preceding keys, and a mask of tuples that start a new rank.
        """
        popped = queue.pop(self._pop)
        keys_before = self._keys_before(popped[1] >> _PREFIX_BITS, descending)
        while (
            generations := self._descendants(popped, keys_before, descending)
        ) is None:
            keys = popped[0] >> _NAME_BITS
            split = keys.searchsorted(min(keys[len(keys) // 2], keys[-1] - 1), "right")
            queue.put_back(popped[:, split:])
            popped, keys_before = popped[:, :split], keys_before[:split]
        block = (*popped, keys_before, group_start_mask(popped[0]))
        if not generations:
            return block
        merged = [
            np.append(*pair)
            for pair in zip(block, _sort_induced_suffixes(popped[0], generations))
        ]
        order = merged[0].argsort(kind="stable")
        return tuple(field.take(order) for field in merged)

    def _descendants(
        self, popped: np.ndarray, keys_before: np.ndarray, descending: bool
    ) -> list | None:
        """Return ``parents, keys, positions, keys_before`` for each generation of induced suffixes.

        ``parents`` indexes into the previous generation. Return None if they exceed the capacity.
        """
        keys = popped[0] >> _NAME_BITS
        positions = popped[1] >> _PREFIX_BITS
        generations = []
        last_key = keys[-1]
        capacity = 4 * self._space.block_items
        while capacity >= 0:
            parents = np.flatnonzero((keys_before >= keys) & (keys_before < last_key))
            if not len(parents):
                return generations
            keys = keys_before[parents]
            positions = positions[parents] - 1
            capacity = capacity - len(parents)
            keys_before = self._keys_before(positions, descending)
            generations.append((parents, keys, positions, keys_before))
        return None

    def _words_at(self, positions: np.ndarray) -> np.ndarray:
        """Read eight bytes at each position by combining two aligned words."""
        bit_offsets = positions * (8 * self._text.itemsize)
        word_indices = bit_offsets >> 6
        shifts = (bit_offsets & 63).view(np.uint64)
        return (
            self._words.take(word_indices) >> shifts
            | self._words[1:].take(word_indices) << 64 - shifts
        )

    def _extended(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair, starting from the known lower bound ``lcp``."""
        max_lcp = np.minimum(self._length - np.maximum(left, right), self._limit)
        active_pairs = np.flatnonzero(lcp < max_lcp)
        while len(active_pairs):
            n_matched = lcp[active_pairs]
            diff_bits = self._words_at(left[active_pairs] + n_matched)
            diff_bits ^= self._words_at(right[active_pairs] + n_matched)
            n_matched += np.bitwise_count((diff_bits - 1) & ~diff_bits) // (
                8 * self._text.itemsize
            )
            lcp[active_pairs] = n_matched
            active_pairs = active_pairs[
                (diff_bits == 0) & (n_matched < max_lcp[active_pairs])
            ]
        return np.minimum(lcp, max_lcp)


def _to_reverse_pass_seeds(
    keys: np.ndarray, names: np.ndarray, positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert ranked suffixes to seeds for the opposite pass, given their ``keys`` in that pass."""
    payloads = positions << _PREFIX_BITS
    payloads[:-1] |= lcp[1:]
    return (keys << _NAME_BITS | (_LAST_NAME - names))[::-1], payloads[::-1]


def _sort_induced_suffixes(
    popped_priorities: np.ndarray, generations: list[tuple]
) -> tuple[np.ndarray, ...]:
    """Sort the suffixes induced by popped tuples into a block in the ``_next_block`` format.

    Their parents have no names yet. They sort after all popped tuples with the same key, and ties
    are broken by comparing their ancestor chains with prefix doubling.
    """
    roots = generations[0][0]
    parent_indices = [np.arange(len(roots))] * 2
    offset = len(roots)
    for (prev_parents, *_), (parents, *_) in pairwise(generations):
        parent_indices.append(offset + parents)
        offset += len(prev_parents)
    ancestor = np.concatenate(parent_indices)
    _, keys, positions, keys_before = map(np.concatenate, zip(*generations))
    priorities = keys << _NAME_BITS | _LAST_NAME
    ranks = np.unique(
        np.append(popped_priorities[roots], priorities), return_inverse=True
    )[1]
    for _ in range(len(generations).bit_length()):
        ranks = np.unique(ranks << _NAME_BITS | ranks[ancestor], return_inverse=True)[1]
        ancestor = ancestor[ancestor]
    ranks = ranks[len(roots) :]
    order = ranks.argsort()
    return (
        priorities[order],
        positions[order] << _PREFIX_BITS,
        keys_before[order],
        group_start_mask(ranks[order]),
    )
