"""Vectorized edge-point and edge-edge operations for geometry batches.

The formulas subtract coordinates before multiplying. Differences of nearby doubles are exact, so
shared vertices and edges are detected without a tolerance, however far they are from the origin.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from typing import Self

import numpy as np

from roofmatch.functions.batches import (
    GeometryBatch,
    iter_range_pairs,
    positions_in_group,
)


@dataclass(frozen=True)
class Edges:
    """Directed edges from ``x1, y1`` to ``x2, y2``, ordered by ``shape`` and ``ring`` index.

    Methods that take points or other edges operate element-wise.
    """

    shape: np.ndarray
    ring: np.ndarray
    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray

    @classmethod
    def between(
        cls, batch: GeometryBatch, start_idx: np.ndarray, end_idx: np.ndarray
    ) -> Self:
        """Build edges from start and end vertex indices."""
        coords = (
            axis[idx] for idx in (start_idx, end_idx) for axis in (batch.x, batch.y)
        )
        return cls(
            batch.shape_of_point[start_idx], batch.ring_of_point[start_idx], *coords
        )

    @classmethod
    def of(cls, batch: GeometryBatch) -> Self:
        """Build edges between consecutive vertices; a single point becomes a zero-length edge."""
        is_point = (batch.ring_sizes == 1)[batch.ring_of_point]
        end_idx = np.flatnonzero(is_point | (positions_in_group(batch.ring_sizes) > 0))
        return cls.between(
            batch, np.where(is_point[end_idx], end_idx, end_idx - 1), end_idx
        )

    def __getitem__(self, index: np.ndarray) -> Self:
        return Edges(*(getattr(self, field.name)[index] for field in fields(self)))

    @cached_property
    def x_range(self) -> tuple[np.ndarray, np.ndarray]:
        """The minimum and maximum x of each edge."""
        return np.minimum(self.x1, self.x2), np.maximum(self.x1, self.x2)

    @cached_property
    def y_range(self) -> tuple[np.ndarray, np.ndarray]:
        """The minimum and maximum y of each edge."""
        return np.minimum(self.y1, self.y2), np.maximum(self.y1, self.y2)

    @cached_property
    def heading(self) -> np.ndarray:
        """The x direction of each edge: 1 for east, -1 for west, 0 for vertical."""
        return np.sign(self.x2 - self.x1)

    def turn(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the point's orientation: positive if left, negative if right, 0 if collinear."""
        return (self.x2 - self.x1) * (y - self.y1) - (self.y2 - self.y1) * (x - self.x1)

    def passes_through(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return whether the point lies on the edge, including its endpoints."""
        in_bbox = ((self.x1 - x) * (self.x2 - x) <= 0) & (
            (self.y1 - y) * (self.y2 - y) <= 0
        )
        return in_bbox & (self.turn(x, y) == 0)

    def winding(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the edge's winding number contribution for a ray cast north from the point.

        Over a polygon with clockwise shells, this sums to 1 for an interior point and 0 otherwise.
        """
        spans_x = (self.x1 <= x) != (self.x2 <= x)
        return self.heading * (spans_x & (self.heading * self.turn(x, y) < 0))

    def distance_to(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the shortest distance from the point to the edge."""
        dx = self.x2 - self.x1
        dy = self.y2 - self.y1
        px = x - self.x1
        py = y - self.y1
        t = np.clip(safe_divide(px * dx + py * dy, dx * dx + dy * dy), 0, 1)
        return np.sqrt((px - t * dx) ** 2 + (py - t * dy) ** 2)

    def meet(self, other: Self) -> np.ndarray:
        """Return whether two edges intersect or touch. Either may have zero length."""
        bboxes_intersect = np.minimum(*self._common_extent(other)) >= 0
        return bboxes_intersect & self._line_meets(other) & other._line_meets(self)

    def run_together(self, other: Self) -> np.ndarray:
        """Return whether two edges are collinear and overlap by a positive length."""
        is_collinear = (self.turn(other.x1, other.y1) == 0) & (
            self.turn(other.x2, other.y2) == 0
        )
        return is_collinear & (np.maximum(*self._common_extent(other)) > 0)

    def gaps(self, other: Self) -> tuple[np.ndarray, ...]:
        """Return both ends of the shared x range and this edge's height above ``other`` at each."""
        x_bounds = _intersect_intervals(self.x_range, other.x_range)
        return *x_bounds, *(
            (self.y1 - other.y1) + (self._climb(x) - other._climb(x)) for x in x_bounds
        )

    def overlap_terms(self, other: Self) -> np.ndarray:
        """Return each edge pair's contribution to the intersection area of two oriented polygons.

        The edges must overlap in x. On a vertical line, the length inside both polygons is a signed
        sum of the distances between their crossings. Integrating over x gives one term per edge
        pair: half the area between them. Holes and concave polygons need no special handling.
        """
        west, east, west_gap, east_gap = self.gaps(other)
        abs_gap_sum = np.abs(west_gap) + np.abs(east_gap)
        crossing_term = safe_divide(west_gap**2 + east_gap**2, abs_gap_sum)
        area_between = (
            (east - west)
            * np.where(west_gap * east_gap < 0, crossing_term, abs_gap_sum)
            / 2
        )
        return -self.heading * other.heading * area_between / 2

    def _climb(self, x: np.ndarray) -> np.ndarray:
        return safe_divide(x - self.x1, self.x2 - self.x1) * (self.y2 - self.y1)

    def _line_meets(self, other: Self) -> np.ndarray:
        return (
            np.sign(self.turn(other.x1, other.y1)) * self.turn(other.x2, other.y2) <= 0
        )

    def _common_extent(self, other: Self) -> list[np.ndarray]:
        ranges = _intersect_intervals(
            self.x_range, other.x_range
        ), _intersect_intervals(self.y_range, other.y_range)
        return [high - low for low, high in ranges]


def safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the divisor is 0."""
    return dividend / np.where(divisor == 0, np.inf, divisor)


def candidate_edge_pairs(a: Edges, b: Edges) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of index pairs for edges of ``a`` and ``b`` with equal ``shape`` and x overlap.

    Only these edges can intersect or lie above one another. Sorting avoids an all-pairs comparison.
    """
    yield from _pairs_starting_in_x_range(a, b, "left")
    yield from ((i, j) for j, i in _pairs_starting_in_x_range(b, a, "right"))


def _pairs_starting_in_x_range(
    a: Edges, b: Edges, side: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    # NumPy sorts complex numbers by real then imaginary part, giving a composite (shape, x) key.
    keys = b.shape + 1j * b.x_range[0]
    order = np.argsort(keys, kind="stable")
    start = np.searchsorted(keys[order], a.shape + 1j * a.x_range[0], side)
    stop = np.searchsorted(keys[order], a.shape + 1j * a.x_range[1], "right")
    return ((i, order[j]) for i, j in iter_range_pairs(start, stop - start))


def _intersect_intervals(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
    return np.maximum(a[0], b[0]), np.minimum(a[1], b[1])
