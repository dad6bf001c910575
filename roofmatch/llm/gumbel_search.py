"""Sample lattice paths without replacement using A* search for the top Gumbel scores.

If independent Gumbel noise is added to the log probability of every path, the top ``k`` paths form
a sample without replacement (Kool, van Hoof and Welling, 2019). The noise is sampled top-down
(Maddison, Tarlow and Minka, 2014): the agenda holds disjoint sets of paths, each keyed by its
maximum score, which is an exact heuristic. Only the highest-scoring set is expanded.
"""

import heapq
import math
import random
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from roofmatch.llm.piece_lattice import Lattice, Path


class Sample(NamedTuple):
    """A sampled path's pieces, log probability, perturbed score and log inclusion probability."""

    pieces: np.ndarray
    log_prob: float
    perturbed: float
    log_inclusion: float


class _Branch(NamedTuple):
    """Paths that share a previous ``sample``'s prefix up to ``step``, then diverge on ``edge``."""

    sample: int
    step: int
    edge: int


class _BranchRange(NamedTuple):
    """Paths that first diverge from a previous ``sample`` at a step in ``[step, end)``."""

    sample: int
    step: int
    end: int


class GumbelSearch:
    """Gumbel top-k search over one text. Random rollouts (``dives``) complete the samples."""

    def __init__(self, lattice: Lattice, dives: Sequence[Path], seed: int):
        self._lattice = lattice
        self._dives = dives
        self._random = random.Random(seed)
        self._agenda: list[tuple[float, int, _Branch | _BranchRange]] = []
        self._arrivals = count()
        self._paths: list[Path] = []
        self._scores: list[float] = []
        # Log probability of the path suffix starting at each step, per sample.
        self._tails: list[np.ndarray] = []

    def samples(self) -> list[Sample]:
        """Return one distinct path per rollout, or all paths if fewer exist, highest score first."""
        self._emit(self._dives[0], 0, self._gumbel(0.0, math.inf))
        while self._agenda and len(self._paths) < len(self._dives):
            neg_score, _, path_set = heapq.heappop(self._agenda)
            if isinstance(path_set, _Branch):
                self._emit(self._finished(path_set), path_set.step + 1, -neg_score)
            else:
                self._split(path_set, -neg_score)
        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        pieces = self._lattice.pieces
        return [
            Sample(
                pieces[path.edges],
                suffix_logp[0],
                score,
                _log_inclusion_probability(suffix_logp[0], threshold),
            )
            for path, suffix_logp, score in zip(self._paths, self._tails, self._scores)
        ]

    def _gumbel(self, log_mass: float, upper_bound: float) -> float:
        """Sample a path set's maximum score from Gumbel(``log_mass``) truncated at ``upper_bound``."""
        untruncated = log_mass - math.log(self._random.expovariate() or math.ulp(0))
        return min(untruncated, upper_bound) - math.log1p(
            math.exp(-abs(untruncated - upper_bound))
        )

    def _offer(self, path_set: _Branch | _BranchRange, score: float) -> None:
        heapq.heappush(self._agenda, (-score, next(self._arrivals), path_set))

    def _offer_departures(self, branches: _BranchRange, upper_bound: float) -> None:
        path_logp, start_logp, end_logp = self._tails[branches.sample][
            [0, branches.step, branches.end]
        ].tolist()
        if start_logp < end_logp:
            log_mass = (
                path_logp - start_logp + math.log(-math.expm1(start_logp - end_logp))
            )
            self._offer(branches, self._gumbel(log_mass, upper_bound))

    def _emit(self, path: Path, prefix_len: int, score: float) -> None:
        """Record the best path for a prefix of ``prefix_len`` steps and enqueue the others sharing it."""
        suffix_logp = np.zeros(len(path.edges) + 1)
        self._lattice.log_probs.take(path.edges)[::-1].cumsum(out=suffix_logp[-2::-1])
        self._paths.append(path)
        self._scores.append(score)
        self._tails.append(suffix_logp)
        self._offer_departures(
            _BranchRange(len(self._paths) - 1, prefix_len, len(path.edges)), score
        )

    def _split(self, branches: _BranchRange, score: float) -> None:
        """Sample which branch attains ``score``, then enqueue it and the lower-scoring remainder."""
        path = self._paths[branches.sample]
        suffix_logp = self._tails[branches.sample]
        start_logp = suffix_logp[branches.step]
        end_logp = suffix_logp[branches.end]
        sampled_logp = start_logp - math.log1p(
            self._random.random() * math.expm1(start_logp - end_logp)
        )
        branch_step = (
            int(
                min(
                    suffix_logp.searchsorted(sampled_logp, "right"),
                    suffix_logp.searchsorted(end_logp),
                )
            )
            - 1
        )
        other_edges = self._edges_from(path.positions[branch_step])
        del other_edges[path.edges[branch_step]]
        best_edge = self._draw(other_edges)
        prefix_logp = suffix_logp[0] - suffix_logp[branch_step]
        for edge, log_prob in other_edges.items():
            edge_score = (
                score
                if edge == best_edge
                else self._gumbel(prefix_logp + log_prob, score)
            )
            self._offer(_Branch(branches.sample, branch_step, edge), edge_score)
        self._offer_departures(branches._replace(end=branch_step), score)
        self._offer_departures(branches._replace(step=branch_step + 1), score)

    def _edges_from(self, position: int) -> dict[int, float]:
        node = self._lattice.node_at[position]
        start, end = self._lattice.first_edge[node : node + 2].tolist()
        return dict(enumerate(self._lattice.log_probs[start:end].tolist(), start))

    def _draw(self, log_probs: dict[int, float]) -> int:
        return max(log_probs, key=lambda edge: self._gumbel(log_probs[edge], math.inf))

    def _finished(self, branch: _Branch) -> Path:
        """Sample the branch's top-scoring path by a random walk until it joins the next rollout."""
        lattice = self._lattice
        parent_path = self._paths[branch.sample]
        rollout = self._dives[len(self._paths)]
        end = rollout.positions[-1] + lattice.lengths[rollout.edges[-1]]
        positions = [parent_path.positions[branch.step]]
        edges = [branch.edge]
        while True:
            position = positions[-1] + lattice.lengths[edges[-1]]
            join_step = rollout.positions.searchsorted(position)
            if position == end or (
                join_step < len(rollout.positions)
                and rollout.positions[join_step] == position
            ):
                break
            positions.append(position)
            edges.append(self._draw(self._edges_from(position)))
        segments = zip(parent_path, (positions, edges), rollout)
        return Path(
            *(
                np.concatenate([a[: branch.step], b, c[join_step:]])
                for a, b, c in segments
            )
        )


def _log_inclusion_probability(log_prob: float, threshold: float) -> float:
    """Return the log probability that a path's perturbed score exceeds the threshold."""
    margin = log_prob - threshold
    # Outside these bounds, the formula equals its asymptotic limits in double precision.
    return margin if margin < -40 else math.log(-math.expm1(-math.exp(min(margin, 4))))
