"""Prepare lon/lat geometries for comparison: validate, project, canonicalize and measure."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from roofmatch.functions.batches import (
    AREA,
    GeometryBatch,
    positions_in_group,
    to_struct_array,
    starts,
    apply_arrow_udf,
)
from roofmatch.functions.edges import Edges, safe_divide
from roofmatch.functions.geometry import BBOX_COLUMNS, PARTS_TYPE
from roofmatch.functions.grid import CELL_ZOOM, EARTH_RADIUS
from roofmatch.functions.tile_runs import RUNS_TYPE, find_tile_runs
from roofmatch.functions.validity import DEGREE_LIMITS, find_validation_errors

MEASURES = (*BBOX_COLUMNS, "area", "x", "y")

_MEASURES_TYPE = ", ".join(f"{name}: double" for name in MEASURES)
_PREPARED_TYPE = f"struct<parts: {PARTS_TYPE}, cells: {RUNS_TYPE}, {_MEASURES_TYPE}>"


def prepare_geometry(lonlat: Column | str) -> Column:
    """Return a struct of ``parts`` in metres, the ``cells`` they cover, and their ``MEASURES``.

    Shells are oriented clockwise, holes counter-clockwise, and every ring starts at its
    lexicographically smallest vertex.
    """
    return apply_arrow_udf(_prepare_geometries, _PREPARED_TYPE, lonlat)


def prepare_if_valid(lonlat: Column | str) -> Column:
    """Return a struct of the validation error (``defect``) or, if valid, the ``prepared`` value."""
    return apply_arrow_udf(
        prepare_batch, f"defect string, prepared {_PREPARED_TYPE}", lonlat
    )


def measure_geometry(geom: Column | str) -> Column:
    """Return a prepared geometry's bounding box, ``area`` and centroid ``x, y`` as a struct."""
    return apply_arrow_udf(_measure_batch, f"struct<{_MEASURES_TYPE}>", geom)


def prepare_batch(lonlat: pa.Array) -> pa.Array:
    """Compute the ``prepare_if_valid`` struct for each geometry in a batch."""
    errors = find_validation_errors(lonlat, DEGREE_LIMITS)
    is_valid = np.asarray(errors.is_null()) & np.asarray(lonlat.is_valid())
    prepared_indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
    prepared = _prepare_geometries(lonlat.filter(is_valid))
    return to_struct_array(defect=errors, prepared=prepared.take(prepared_indices))


def _prepare_geometries(lonlat: pa.Array) -> pa.Array:
    batch = _rotate_rings_to_min_vertex(
        _orient_rings(_project_to_metres(GeometryBatch.of(lonlat)))
    )
    return to_struct_array(
        parts=batch.parts(),
        cells=find_tile_runs(batch, CELL_ZOOM),
        **_compute_measures(batch),
    )


def _measure_batch(geom: pa.Array) -> pa.Array:
    return to_struct_array(**_compute_measures(GeometryBatch.of(geom)))


def _project_to_metres(batch: GeometryBatch) -> GeometryBatch:
    # Adding zero normalizes -0.0 to 0.0, so equal coordinates are bitwise identical.
    x = EARTH_RADIUS * np.radians(batch.x) + 0.0
    y = EARTH_RADIUS * np.log(np.tan(np.pi / 4 + np.radians(batch.y) / 2))
    return replace(batch, x=x, y=y)


def _orient_rings(batch: GeometryBatch) -> GeometryBatch:
    ring_idx = batch.ring_of_point
    vertex_idx = positions_in_group(batch.ring_sizes)
    is_areal = batch.dimension[batch.shape_of_ring] == AREA
    is_reversed = is_areal & ((batch.ring_areas > 0) != batch.is_shell)
    vertex_idx = np.where(
        is_reversed[ring_idx], batch.ring_sizes[ring_idx] - 1 - vertex_idx, vertex_idx
    )
    return batch.reordered(starts(batch.ring_sizes)[ring_idx] + vertex_idx)


def _rotate_rings_to_min_vertex(batch: GeometryBatch) -> GeometryBatch:
    """Rotate each ring to start at its minimum vertex, using the first of consecutive repeats."""
    ring_idx = batch.ring_of_point
    vertex_idx = positions_in_group(batch.ring_sizes)
    ring_starts = starts(batch.ring_sizes)
    y = np.where(
        batch.x == np.minimum.reduceat(batch.x, ring_starts)[ring_idx], batch.y, np.inf
    )
    is_min = y == np.minimum.reduceat(y, ring_starts)[ring_idx]
    shift = np.maximum.reduceat(
        vertex_idx * (is_min & ~np.roll(is_min, 1)), ring_starts
    )
    rotated_idx = (vertex_idx + shift[ring_idx]) % np.maximum(batch.ring_sizes - 1, 1)[
        ring_idx
    ]
    is_areal = batch.dimension[batch.shape_of_point] == AREA
    return batch.reordered(
        ring_starts[ring_idx] + np.where(is_areal, rotated_idx, vertex_idx)
    )


def _compute_measures(batch: GeometryBatch) -> dict[str, np.ndarray]:
    """Compute the bounding box, area and centroid of each geometry.

    Polygon centroids are area-weighted over a triangle fan from each ring's first vertex; line
    centroids are length-weighted. Moments are taken about a bounding box corner to preserve
    precision for small geometries far from the origin.
    """
    edges = Edges.of(batch)
    apex_idx = starts(batch.ring_sizes)[edges.ring]
    is_areal = batch.dimension[edges.shape] == AREA
    triangle_areas = -edges.turn(batch.x[apex_idx], batch.y[apex_idx]) / 2
    weights = np.where(
        is_areal, triangle_areas, np.hypot(edges.x2 - edges.x1, edges.y2 - edges.y1)
    )
    total_weight = batch.totals(edges.shape, weights)

    def compute_centroid(origin: np.ndarray, *vertex_coords: np.ndarray) -> np.ndarray:
        start, end, apex = (coord - origin[edges.shape] for coord in vertex_coords)
        centroids = np.where(is_areal, (start + end + apex) / 3, (start + end) / 2)
        return origin + safe_divide(
            batch.totals(edges.shape, weights * centroids), total_weight
        )

    return {
        **dict(zip(BBOX_COLUMNS, batch.boxes)),
        "area": np.where(batch.dimension == AREA, total_weight, 0.0),
        "x": compute_centroid(batch.boxes[0], edges.x1, edges.x2, batch.x[apex_idx]),
        "y": compute_centroid(batch.boxes[1], edges.y1, edges.y2, batch.y[apex_idx]),
    }
