"""Exact spatial join predicates for two prepared geometries in the same row."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from roofmatch.functions import batches
from roofmatch.functions.batches import AREA, GeometryBatch, apply_arrow_udf
from roofmatch.functions.edges import Edges, candidate_edge_pairs, safe_divide

_SEGMENT_FIELDS = ("x1", "y1", "x2", "y2", "west", "east", "winding")


def relation(
    a: Column | str, b: Column | str, x: Column | str, y: Column | str
) -> Column:
    """Return the spatial relation as a struct of ``intersects``, ``overlap`` and ``holds_point``.

    Touching counts as intersecting, and ``overlap`` is the intersection area. ``holds_point`` is
    true if the point ``x, y`` lies strictly inside ``a``.
    """
    return_type = "intersects boolean, overlap double, holds_point boolean"
    return apply_arrow_udf(find_relations, return_type, a, b, x, y)


def edge_segments_below(
    a: Column | str, b: Column | str, a_yields: Column | str
) -> Column:
    """Return the segments where an edge of ``a`` lies below an edge of ``b``.

    Each segment spans ``west`` to ``east`` on the edge ``x1, y1, x2, y2``. The ``winding`` values
    of the segments covering a point on that edge sum to 1 if it is inside ``b`` and 0 otherwise.
    ``a_yields`` breaks ties for coincident edges: if true, the edge of ``a`` counts as below.
    """
    fields = ", ".join(f"{name}: double" for name in _SEGMENT_FIELDS)
    return apply_arrow_udf(
        _edge_segments_below_batch, f"array<struct<{fields}>>", a, b, a_yields
    )


def find_relations(
    a_geom: pa.Array, b_geom: pa.Array, x: pa.Array, y: pa.Array
) -> pa.Array:
    """Compute the ``relation`` struct for each geometry pair in a batch."""
    a_batch = GeometryBatch.of(a_geom)
    b_batch = GeometryBatch.of(b_geom)
    a_edges = Edges.of(a_batch)
    b_edges = Edges.of(b_batch)
    sum_by_row = a_batch.totals
    intersection_count, a_vertices_inside, b_vertices_inside, overlap = np.zeros(
        (4, len(a_batch))
    )
    for i, j in candidate_edge_pairs(a_edges, b_edges):
        a, b = a_edges[i], b_edges[j]
        intersection_count += sum_by_row(a.shape, a.meet(b))
        a_vertices_inside += sum_by_row(a.shape, b.winding(a.x1, a.y1))
        b_vertices_inside += sum_by_row(a.shape, a.winding(b.x1, b.y1))
        overlap += sum_by_row(a.shape, a.overlap_terms(b))

    a_is_areal = a_batch.dimension == AREA
    b_is_areal = b_batch.dimension == AREA
    is_nested = b_is_areal & (a_vertices_inside != 0) | a_is_areal & (
        b_vertices_inside != 0
    )
    point = x.to_numpy()[a_edges.shape], y.to_numpy()[a_edges.shape]
    is_inside = sum_by_row(a_edges.shape, a_edges.winding(*point)) != 0
    is_on_boundary = sum_by_row(a_edges.shape, a_edges.passes_through(*point)) > 0
    return batches.to_struct_array(
        intersects=(intersection_count > 0) | is_nested,
        overlap=np.where(a_is_areal & b_is_areal, np.maximum(overlap, 0), 0.0),
        holds_point=a_is_areal & is_inside & ~is_on_boundary,
    )


def _edge_segments_below_batch(
    a_geom: pa.Array, b_geom: pa.Array, a_yields: pa.Array
) -> pa.Array:
    a_batch = GeometryBatch.of(a_geom)
    below_on_tie = np.asarray(a_yields)
    a_edges = Edges.of(a_batch)
    b_edges = Edges.of(GeometryBatch.of(b_geom))
    row_index_chunks, segment_chunks = [], []
    for i, j in candidate_edge_pairs(a_edges, b_edges):
        a, b = a_edges[i], b_edges[j]
        west, east, west_gap, east_gap = a.gaps(b)
        is_coincident = (west_gap == 0) & (east_gap == 0)
        is_below = (west < east) & (
            (west_gap < 0) | (east_gap < 0) | is_coincident & below_on_tie[a.shape]
        )
        crossing_x = west + (east - west) * safe_divide(west_gap, west_gap - east_gap)
        x_bounds = np.where(west_gap > 0, crossing_x, west), np.where(
            east_gap > 0, crossing_x, east
        )
        row_index_chunks.append(a.shape[is_below])
        segment_chunks.append(
            np.array([a.x1, a.y1, a.x2, a.y2, *x_bounds, b.heading])[:, is_below]
        )
    row_indices = np.concatenate(row_index_chunks)
    fields = dict(
        zip(_SEGMENT_FIELDS, np.hstack(segment_chunks)[:, np.argsort(row_indices)])
    )
    return batches.to_list_array(
        batches.to_struct_array(**fields), a_batch.totals(row_indices)
    )
