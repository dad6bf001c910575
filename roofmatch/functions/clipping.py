"""Polygon clipping against a rectangle (Sutherland-Hodgman)."""

from pyspark.sql import Column

from roofmatch.functions import geometry

# The four clip boundaries; the sign of ``inward`` selects the side to keep.
_CLIP_BOUNDARIES_SQL = """array(
    named_struct('is_x', true, 'at', west, 'inward', 1),
    named_struct('is_x', true, 'at', east, 'inward', -1),
    named_struct('is_x', false, 'at', south, 'inward', 1),
    named_struct('is_x', false, 'at', north, 'inward', -1))"""

# Intersection of the edge from ``p`` to ``q`` with the clip boundary ``border``.
_INTERSECTION_SQL = """named_struct(
    'x', IF(border.is_x, border.at, p.x + (q.x - p.x) * (border.at - p.y) / (q.y - p.y)),
    'y', IF(border.is_x, p.y + (q.y - p.y) * (border.at - p.x) / (q.x - p.x), border.at))"""


def clip(geom: str) -> Column:
    """Clip a polygonal geometry to the row's ``west, south, east, north`` bounds.

    Rings are never split: if clipping separates a concave polygon into pieces, they stay connected
    by degenerate edges along the boundary. Tile renderers expect this, and the area remains exact.
    """
    p_distance, q_distance = (
        f"(IF(border.is_x, {v}.x, {v}.y) - border.at) * border.inward" for v in "pq"
    )
    clipped = f"""array_compact(flatten(zip_with(
        corners, concat(slice(corners, 2, size(corners)), slice(corners, 1, 1)),
        (p, q) -> array(
            IF({p_distance} >= 0, p, NULL), IF({p_distance} * {q_distance} < 0, {_INTERSECTION_SQL}, NULL)))))"""
    ring = f"""aggregate({_CLIP_BOUNDARIES_SQL}, slice(ring, 2, size(ring)), (corners, border) -> {clipped},
        corners -> concat(corners, slice(corners, 1, 1)))"""
    polygon = f"filter(transform(rings, ring -> {ring}), ring -> size(ring) > 3)"
    parts = (
        f"filter(transform({geom}.parts, rings -> {polygon}), rings -> size(rings) > 0)"
    )
    return geometry.geometry_from_parts(f"{geom}.gtype", parts)
