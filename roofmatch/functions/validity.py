"""Geometry validation against the Simple Features standard, with a reason for each failure."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from roofmatch.functions.batches import (
    AREA,
    GeometryBatch,
    group_indices,
    starts,
    apply_arrow_udf,
)
from roofmatch.functions.edges import Edges, candidate_edge_pairs
from roofmatch.functions.grid import MAX_LATITUDE, MAX_LONGITUDE

DEGREE_LIMITS = (MAX_LONGITUDE, MAX_LATITUDE)

# Minimum vertex count of a point, a line and a closed ring, excluding repeated points.
_MIN_VERTICES = np.array([1, 2, 4])
# Rounding tolerance for a sum of areas, relative to the total magnitude of its terms.
_AREA_TOLERANCE = 1e-10


def validation_error(lonlat: Column | str) -> Column:
    """Return the first rule that a geometry in degrees violates, or null if it is valid or null."""
    return apply_arrow_udf(
        lambda geoms: find_validation_errors(geoms, DEGREE_LIMITS), "string", lonlat
    )


def find_validation_errors(
    geom: pa.StructArray, limits: tuple[float, float] = (np.inf, np.inf)
) -> pa.Array:
    """Compute ``validation_error`` for a batch whose coordinates must be within ``limits``."""
    shapes = GeometryBatch.of(geom).without_repeats()
    ring_dimension = shapes.dimension[shapes.shape_of_ring]
    in_range = (np.abs(shapes.x) <= limits[0]) & (np.abs(shapes.y) <= limits[1])
    has_too_few_points = shapes.ring_sizes < _MIN_VERTICES[ring_dimension]
    violations = {
        "empty": shapes.totals(shapes.shape_of_point) == 0,
        "out_of_range": shapes.totals(shapes.shape_of_point[~in_range]) > 0,
        "open_ring": _has_open_ring(shapes),
        "too_few_points": shapes.totals(shapes.shape_of_ring[has_too_few_points]) > 0,
    }
    needs_ring_checks = (shapes.dimension == AREA) & ~np.any(
        list(violations.values()), axis=0
    )
    polygons = shapes.keeping(needs_ring_checks[shapes.shape_of_point])
    violations["self_intersection"] = _has_self_intersection(polygons)
    violations["ring_layout"] = _has_invalid_topology(polygons)
    error_mask = np.array(list(violations.values())) & np.asarray(geom.is_valid())
    return pa.array(list(violations)).take(
        pa.array(error_mask.argmax(axis=0), mask=~error_mask.any(axis=0))
    )


def _has_open_ring(shapes: GeometryBatch) -> np.ndarray:
    non_empty_rings = np.flatnonzero(shapes.ring_sizes)
    ring_starts = starts(shapes.ring_sizes)[non_empty_rings]
    closing_edges = Edges.between(
        shapes, ring_starts + shapes.ring_sizes[non_empty_rings] - 1, ring_starts
    )
    is_open = (closing_edges.x1 != closing_edges.x2) | (
        closing_edges.y1 != closing_edges.y2
    )
    return (shapes.dimension == AREA) & (
        shapes.totals(closing_edges.shape[is_open]) > 0
    )


def _has_self_intersection(shapes: GeometryBatch) -> np.ndarray:
    """Flag shapes with a ring that crosses, touches or overlaps itself."""
    edges = Edges.of(shapes)
    is_invalid = np.zeros(len(shapes), bool)
    for i, j in candidate_edge_pairs(edges, edges):
        same_ring = (i < j) & (edges.ring[i] == edges.ring[j])
        a = edges[i[same_ring]]
        b = edges[j[same_ring]]
        index_gap = (j - i)[same_ring]
        is_adjacent = (index_gap == 1) | (index_gap == shapes.ring_sizes[a.ring] - 2)
        is_invalid[a.shape[np.where(is_adjacent, a.run_together(b), a.meet(b))]] = True
    return is_invalid


def _has_invalid_topology(shapes: GeometryBatch) -> np.ndarray:
    """Flag shapes whose rings are valid individually but form an invalid topology.

    If rings cross, a hole is nested or outside its shell, or polygons overlap, then some region has
    a winding number w other than 0 and 1, so the integral of w(w - 1) / 2 is positive. That integral
    is the area of the holes plus the signed overlaps of all pairs of rings. It is evaluated both per
    polygon and per shape.
    """
    shapes = shapes.keeping(
        (shapes.totals(shapes.shape_of_ring) > 1)[shapes.shape_of_point]
    )
    edges = Edges.of(shapes)
    polygon_of_ring = group_indices(shapes.polygon_sizes)
    shape_of_polygon = group_indices(shapes.shape_sizes)
    n_polygons = len(shapes.polygon_sizes)
    orientation = np.sign(shapes.ring_areas) * np.where(shapes.is_shell, 1, -1)

    is_invalid = shapes.totals(shape_of_polygon[shapes.polygon_sizes == 0]) > 0
    intra_overlap, inter_overlap, tolerance = np.zeros((3, n_polygons))
    intra_overlap += np.bincount(
        polygon_of_ring, np.abs(shapes.ring_areas) * ~shapes.is_shell, n_polygons
    )
    ring_point_pairs = set()
    for i, j in candidate_edge_pairs(edges, edges):
        different_rings = edges.ring[i] != edges.ring[j]
        a = edges[i[different_rings]]
        b = edges[j[different_rings]]
        is_invalid[a.shape[a.run_together(b)]] = True
        # Halve the terms because each pair appears twice, once in each order.
        terms = orientation[a.ring] * orientation[b.ring] * a.overlap_terms(b) / 2
        same_polygon = polygon_of_ring[a.ring] == polygon_of_ring[b.ring]
        intra_overlap += np.bincount(
            polygon_of_ring[a.ring], terms * same_polygon, n_polygons
        )
        inter_overlap += np.bincount(
            polygon_of_ring[a.ring], terms * ~same_polygon, n_polygons
        )
        tolerance += np.bincount(
            polygon_of_ring[a.ring], np.abs(terms) * _AREA_TOLERANCE, n_polygons
        )
        touches = same_polygon & b.passes_through(a.x1, a.y1)
        for ring in (a.ring[touches], b.ring[touches]):
            ring_point_pairs.update(
                zip(ring, zip(polygon_of_ring[ring], a.x1[touches], a.y1[touches]))
            )
    is_invalid[shape_of_polygon[intra_overlap > tolerance]] = True
    is_invalid[shapes.shape_of_ring[_rings_on_cycles(ring_point_pairs)]] = True
    return is_invalid | (
        shapes.totals(shape_of_polygon, intra_overlap + inter_overlap - tolerance) > 0
    )


def _rings_on_cycles(ring_point_pairs: Iterable[tuple]) -> list[int]:
    """Return one ring per cycle of rings and touch points. A cycle disconnects the interior."""
    components, cycle_rings = {}, []
    for ring, point in ring_point_pairs:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in (ring, point)), key=len
        )
        if smaller is larger:
            cycle_rings.append(ring)
        else:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return cycle_rings
