"""The geometry column, and the native expressions that build and read it.

A geometry is a struct of ``gtype`` (Point, LineString, Polygon or MultiPolygon) and ``parts``,
which nests polygons, rings and positions; ring 0 of a polygon is its shell. A Point or LineString
is one polygon with one ring, so that most functions need not look at the type. A column named
``lonlat`` is in degrees and one named ``geom`` in Web-Mercator metres.
"""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_max, array_min, array_size, expr, lit

RING_TYPE = "array<struct<x: double, y: double>>"
PARTS_TYPE = f"array<array<{RING_TYPE}>>"
GEOMETRY_TYPE = f"struct<gtype: string, parts: {PARTS_TYPE}>"
BBOX_COLUMNS = ["xmin", "ymin", "xmax", "ymax"]

# Shared areas below this many square metres are rounding noise or slivers, and count as none.
MIN_AREA = 0.0001


def geometry_from_parts(gtype: str, parts: str) -> Column:
    """A geometry from its type and its nested positions."""
    return expr(f"named_struct('gtype', {gtype}, 'parts', {parts})")


def geometry_from_vertices(gtype: str, stops: str) -> Column:
    """The point, line or polygon that runs through an array of structs with ``x`` and ``y``."""
    return geometry_from_parts(
        gtype, f"array(array(CAST(arrays_zip({stops}.x, {stops}.y) AS {RING_TYPE})))"
    )


def make_point() -> Column:
    """The Point at the row's ``x, y``."""
    return geometry_from_parts("'Point'", "array(array(array(struct(x, y))))")


def is_areal(geom: str) -> Column:
    """Whether the geometry encloses an area."""
    return expr(f"{geom}.gtype IN ('Polygon', 'MultiPolygon')")


def positions(geom: str) -> Column:
    """All positions in one array, closing ones included."""
    return expr(f"flatten(flatten({geom}.parts))")


def point_count(geom: str) -> Column:
    """The number of positions, closing ones included."""
    return array_size(positions(geom))


def bounding_box(geom: str) -> dict[str, Column]:
    """The four ``BOX`` columns."""
    xs, ys = (positions(geom)[axis] for axis in "xy")
    return dict(
        zip(BBOX_COLUMNS, (array_min(xs), array_min(ys), array_max(xs), array_max(ys)))
    )


def map_rings(geom: str, changed: str) -> Column:
    """The geometry with each ``ring`` replaced by an expression of it."""
    parts = f"transform({geom}.parts, rings -> transform(rings, ring -> {changed}))"
    return geometry_from_parts(f"{geom}.gtype", parts)


def map_positions(geom: str, x: str, y: str) -> Column:
    """The geometry with each position ``p`` moved to two expressions of it."""
    return map_rings(geom, f"transform(ring, p -> named_struct('x', {x}, 'y', {y}))")


def edge_lengths(geom: str) -> Column:
    """The length of every edge of every ring, in one array."""
    return expr(
        f"""flatten(transform(flatten({geom}.parts), ring -> transform(
        slice(ring, 2, size(ring)), (p, i) -> hypot(p.x - ring[i].x, p.y - ring[i].y))))"""
    )


def length(geom: str) -> Column:
    """The summed length of all rings, or of the line."""
    return aggregate(edge_lengths(geom), lit(0.0), lambda total, edge: total + edge)


def area(geom: str) -> Column:
    """The area of polygons whose shells run clockwise and whose holes run counter-clockwise."""
    strips = f"""flatten(transform(flatten({geom}.parts), ring -> transform(
        slice(ring, 2, size(ring)),
        (p, i) -> (p.x - ring[i].x) * ((p.y - ring[0].y) + (ring[i].y - ring[0].y)) / 2)))"""
    return expr(f"aggregate({strips}, 0D, (total, strip) -> total + strip)")


def canonicalize_geometry(gtype: str, parts: str) -> Column:
    """The geometry with its holes and polygons sorted, or a line in its lesser direction."""
    ordered = f"""CASE
        WHEN {gtype} = 'LineString' THEN array(array(least({parts}[0][0], reverse({parts}[0][0]))))
        WHEN size({parts}) = 1 AND size({parts}[0]) = 1 THEN {parts}
        ELSE sort_array(transform({parts},
            rings -> concat(slice(rings, 1, 1), sort_array(slice(rings, 2, size(rings))))))
        END"""
    return geometry_from_parts(gtype, ordered)


def geometry_hash(geom: str) -> Column:
    """A 128-bit hash of a canonical geometry; copies of a shape share it."""
    halves = (f"lpad(hex(xxhash64({seed}, {geom})), 16, '0')" for seed in (1, 2))
    return expr(f"unhex({' || '.join(halves)})")
