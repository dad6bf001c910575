"""A weighted lattice of all SentencePiece segmentations for a block of texts.

A node is a byte position and an edge is a piece that starts there. A backward pass computes each
edge's transition probability, so a path's probability is the product of its edge probabilities.
The lattice is built only once for each distinct word in the block.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from roofmatch.llm.blocks import TextBlock, lengths_to_offsets, concat_ranges
from roofmatch.llm.hashing import GOLDEN_GAMMA, mix64
from roofmatch.llm.piece_vocabulary import PieceVocabulary

_SPACE = ord(" ")
# Sentinel appended to every word. This byte never occurs in UTF-8, so no piece contains it.
_END_OF_WORD = 0xFF


class Path(NamedTuple):
    """A sequence of consecutive edges and their start positions in the texts."""

    positions: np.ndarray
    edges: np.ndarray


class Lattice:
    """A lattice where node ``n`` has edges ``first_edge[n] : first_edge[n + 1]``, longest first.

    ``pieces``, ``lengths`` and ``log_probs`` are indexed by edge. ``node_at`` maps each position in
    ``texts`` to its node. ``texts`` is the input block with the model's leading space, if any.
    """

    def __init__(
        self,
        block: TextBlock,
        vocabulary: PieceVocabulary,
        trie: np.ndarray,
        alpha: float,
    ):
        self.texts = _add_leading_spaces(block) if vocabulary.adds_space else block
        words, inverse_indices = _distinct_words(
            self.texts, vocabulary.keeps_words_apart
        )
        matches = _match_pieces(words, vocabulary, trie)

        # All paths pass through each cut point, so the segments between cut points are independent.
        positions = np.arange(len(words), dtype=np.int32)
        max_ends = positions + 1
        n_edges = np.zeros(len(words), np.int32)
        for starts, _, length in matches:
            max_ends[starts] = starts + length
            n_edges[starts] += 1
        is_cut_point = np.append(True, np.maximum.accumulate(max_ends) == positions + 1)
        cut_points = np.flatnonzero(is_cut_point)
        distances = np.repeat(cut_points[1:], np.diff(cut_points)) - positions

        # Number nodes by distance to the next cut point, which is the order of the backward pass.
        order = distances.astype(np.min_scalar_type(distances.max(initial=0))).argsort(
            kind="stable"
        )
        node_ids = np.empty(len(words) + 1, np.int32)
        node_ids[order] = positions
        self.first_edge = lengths_to_offsets(n_edges[order])
        self.pieces, self.lengths, targets = np.empty(
            (3, self.first_edge[-1]), np.int32
        )
        self.node_at = node_ids.take(inverse_indices)
        self._is_joint = np.append(is_cut_point.take(inverse_indices), True)
        write_offsets = self.first_edge[node_ids[:-1] + 1]
        node_ids[is_cut_point] = -1
        for starts, pieces, length in matches:
            edges = write_offsets[starts] = write_offsets[starts] - 1
            self.pieces[edges], self.lengths[edges] = pieces, length
            targets[edges] = node_ids[starts + length]
        log_weights = (alpha * vocabulary.log_weights)[self.pieces]
        self.log_probs = self._normalized(
            log_weights, targets, np.bincount(distances).cumsum()
        )
        # Each node's last edge absorbs any probability mass lost to rounding.
        self._chances = np.exp(self.log_probs)
        self._chances[self.first_edge[1:] - 1] = 1

    def dive(self, seeds: np.ndarray) -> Path:
        """Sample one path through each text, determined only by the text and its seed."""
        edge_probs = self._chances
        sampled_edges = np.full(len(self.node_at), -1, np.int32)
        positions = np.flatnonzero(self._is_joint[:-1])
        base_seeds = seeds - self.texts.offsets[:-1].view(np.uint64) * GOLDEN_GAMMA
        counters = (
            base_seeds[self.texts.rows_at(positions)]
            + positions.view(np.uint64) * GOLDEN_GAMMA
        )
        while len(positions):
            edges = self.first_edge.take(self.node_at.take(positions))
            residuals = (mix64(counters) >> 11).view(
                np.int64
            ) * 2.0**-53 - edge_probs[edges]
            pending = np.flatnonzero(residuals >= 0)
            while len(pending):
                next_edges = edges[pending] = edges[pending] + 1
                next_residuals = residuals[pending] = (
                    residuals[pending] - edge_probs[next_edges]
                )
                pending = pending[next_residuals >= 0]
            sampled_edges[positions] = edges
            positions += self.lengths.take(edges)
            active = np.flatnonzero(~self._is_joint.take(positions))
            positions = positions[active]
            counters = counters[active] + GOLDEN_GAMMA
        positions = np.flatnonzero(sampled_edges >= 0)
        return Path(positions, sampled_edges[positions])

    def _normalized(
        self, log_weights: np.ndarray, targets: np.ndarray, level_offsets: np.ndarray
    ):
        """Normalize edge log weights to log probabilities in place, one level at a time."""
        # Log total weight of all paths from each node to the next cut point, which is target -1.
        backward_scores = np.zeros(len(self.first_edge))
        for start, end in pairwise(level_offsets.tolist()):
            bounds = self.first_edge[start : end + 1]
            edges = slice(bounds[0], bounds[-1])
            log_weights[edges] += backward_scores[targets[edges]]
            backward_scores[start:end] = np.logaddexp.reduceat(
                log_weights[edges], bounds[:-1] - bounds[0]
            )
            log_weights[edges] -= backward_scores[start:end].repeat(
                bounds[1:] - bounds[:-1]
            )
        return log_weights


def _add_leading_spaces(block: TextBlock) -> TextBlock:
    is_nonempty = np.diff(block.offsets) > 0
    data = np.insert(block.data, block.offsets[:-1][is_nonempty], _SPACE)
    return TextBlock(data, block.offsets + lengths_to_offsets(is_nonempty))


def _distinct_words(
    texts: TextBlock, split_at_spaces: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a buffer of distinct words with leading spaces, and each input byte's index in it."""
    is_space = texts.data == _SPACE
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] & split_at_spaces
    is_boundary[texts.offsets] = True
    words = TextBlock(texts.data, np.flatnonzero(is_boundary))
    encoded = words.to_arrow().dictionary_encode()
    distinct = TextBlock.of(encoded.dictionary)
    starts = distinct.offsets[:-1] + np.arange(len(distinct))
    inverse_indices = concat_ranges(
        starts[encoded.indices.to_numpy()], np.diff(words.offsets)
    )
    return np.insert(distinct.data, distinct.offsets[1:], _END_OF_WORD), inverse_indices


def _match_pieces(
    words: np.ndarray, vocabulary: PieceVocabulary, trie: np.ndarray
) -> list[tuple]:
    """Return vocabulary matches in the words as ``starts, pieces, length`` tuples, shortest first.

    Characters with no single-character piece fall back to byte pieces or the unknown piece.
    """
    matches = []
    has_char_piece = np.zeros(len(words), bool)
    starts = np.arange(len(words))
    states = trie[words]
    length = 1
    while len(active := np.flatnonzero(states != 0)):
        starts = starts[active]
        states = states[active].astype(np.int64)
        pieces = vocabulary.piece_at_state[states]
        match_indices = np.flatnonzero(pieces >= 0)
        matches.append(
            (
                match_starts := starts[match_indices],
                pieces := pieces[match_indices],
                length,
            )
        )
        has_char_piece[match_starts] |= vocabulary.is_character[pieces]
        states = trie[states << 8 | words[starts + length]]
        length = length + 1
    starts = np.flatnonzero(~has_char_piece)
    lead_bytes = words[starts]
    widths = (
        1
        if vocabulary.byte_fallback
        else 1 + np.digitize(lead_bytes, [0xC0, 0xE0, 0xF0, 0xF8]) % 4
    )
    return [(starts, vocabulary.fallback_ids[lead_bytes], widths), *matches]
