"""Find the nearest building to each footprint."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roofmatch.operators.cover import explode_to_cells, explode_to_nearby_cells
from roofmatch.operators.skew import skew_join
from roofmatch.operators.spatial_join import find_candidate_pairs
from roofmatch.storage.scratch import stage

# Distances that differ by no more than this many metres count as equal.
DISTANCE_TOLERANCE = 0.001


def with_nearest_building(
    footprints: DataFrame, buildings: DataFrame, radius: float
) -> DataFrame:
    """Add the ``distance`` and ``way_id`` of the nearest building within ``radius``.

    Also adds ``n_nearby``, the number of buildings within the radius. Distances are measured between
    outlines, so the footprints must not intersect any building. Ties are broken by lowest id.
    """
    candidates = find_candidate_pairs(
        explode_to_nearby_cells(footprints, radius),
        explode_to_cells(buildings),
        margin=radius,
    )
    distances = stage(_compute_distances_within_radius(candidates, radius))
    distance_stats = distances.groupBy("shape_id").agg(
        expr("min(distance) AS least"), expr("sum(n_copies) AS n_nearby")
    )
    nearest = (
        skew_join(distances, distance_stats, ["shape_id"])
        .filter(f"distance <= least + {DISTANCE_TOLERANCE}D")
        .groupBy("shape_id", "n_nearby", expr("least AS distance"))
        .agg(expr("min(id) AS way_id"))
    )
    return skew_join(footprints, nearest, ["shape_id"], "left").fillna({"n_nearby": 0})


def _compute_distances_within_radius(candidates: DataFrame, radius: float) -> DataFrame:
    """Return one row per pair within ``radius``: ``a.shape_id, b.id, b.n_copies, distance``.

    Each shape's edges are filtered to those within the radius of the other's bounding box. They are
    then paired and aggregated using codegen, in the same stage as the join.
    """
    edge_arrays = (
        f"{_nearby_edges_sql(side, other_side, radius)} AS {side}_edges"
        for side, other_side in ("ab", "ba")
    )
    edges = (
        candidates.selectExpr("a.shape_id", "b.id", "b.n_copies", *edge_arrays)
        # A non-outer generator would add a filter that evaluates its array a second time.
        .selectExpr("*", "inline_outer(a_edges)").selectExpr(
            "*", "inline_outer(b_edges)"
        )
    )
    distance = f"sqrt(min(least({_squared_distance_sql('a', 'b')}, {_squared_distance_sql('b', 'a')})))"
    pairs = edges.groupBy("shape_id", "id", "n_copies").agg(
        expr(f"{distance} AS distance")
    )
    return pairs.filter(f"distance <= {radius}D")


def _nearby_edges_sql(side: str, other_side: str, radius: float) -> str:
    """Return SQL for the edges of ``side`` within ``radius`` of the other side's bounding box.

    The first vertex of each ring is treated as a zero-length edge.
    """
    endpoints = ", ".join(
        f"{vertex}.{axis} AS {side}_{axis}{endpoint}"
        for endpoint, vertex in ((1, "ring[greatest(place - 1, 0)]"), (2, "tip"))
        for axis in "xy"
    )
    within_radius = " AND ".join(
        f"least(edge.{side}_{axis}1, edge.{side}_{axis}2) - {other_side}.{axis}max <= {radius}D AND "
        f"{other_side}.{axis}min - greatest(edge.{side}_{axis}1, edge.{side}_{axis}2) <= {radius}D"
        for axis in "xy"
    )
    ring_to_edges = f"ring -> transform(ring, (tip, place) -> struct({endpoints}))"
    return f"filter(flatten(transform(flatten({side}.geom.parts), {ring_to_edges})), edge -> {within_radius})"


def _squared_distance_sql(side: str, other_side: str) -> str:
    """Return SQL for the squared point-to-segment distance from one edge's end to the other edge."""
    dx, dy = (f"({other_side}_{axis}2 - {other_side}_{axis}1)" for axis in "xy")
    px, py = (f"({side}_{axis}2 - {other_side}_{axis}1)" for axis in "xy")
    qx, qy = (f"({side}_{axis}2 - {other_side}_{axis}2)" for axis in "xy")
    cross_product = f"({dx} * {py} - {dy} * {px})"
    return f"""CASE
        WHEN {px} * {dx} + {py} * {dy} <= 0 THEN {px} * {px} + {py} * {py}
        WHEN {qx} * {dx} + {qy} * {dy} >= 0 THEN {qx} * {qx} + {qy} * {qy}
        ELSE {cross_product} * {cross_product} / ({dx} * {dx} + {dy} * {dy}) END"""
