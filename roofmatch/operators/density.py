"""Grid-based DBSCAN clustering that avoids enumerating neighbours in dense regions.

The plane is partitioned into squares small enough that all points in a square are neighbours. If a
square has enough points, they are all core points and need no distance checks. Clusters are then
connected components of squares rather than of points.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from roofmatch.operators.components import connected_components
from roofmatch.operators.skew import skew_join
from roofmatch.storage.scratch import stage

# Side length of a square as a fraction of the radius: just under 1 / sqrt(2).
_SQUARE_SIDE_FACTOR = 0.7
_SQUARE_COLUMNS = ["sx", "sy"]
_POSITION_COLUMNS = ["x", "y"]


def find_density_clusters(
    points: DataFrame, radius: float, min_points: int
) -> DataFrame:
    """Cluster points ``id, x, y`` and return ``id, role, cluster_id, n_points``.

    A point with at least ``min_points`` within ``radius``, itself included, is 'core'. Neighbouring
    core points share a cluster, identified by its lowest core id. Any other point is 'border' and
    takes the lowest cluster id among its core neighbours, or is 'isolated' if it has none.
    """
    positions = _classify_positions(points, radius, min_points)
    core_points = positions.filter("is_core").selectExpr(
        "*", "shiftleft(sx, 32) + sy AS node"
    )
    components = connected_components(_find_linked_squares(core_points, radius))
    core_points = skew_join(core_points, components, ["node"], "left")
    core_points = stage(
        core_points.withColumn("component", coalesce("component", "node"))
    )
    cluster_ids = core_points.groupBy("component").agg(
        expr("min(first_id) AS cluster_id")
    )
    core_points = skew_join(core_points, cluster_ids, ["component"])

    border_points = (
        _join_neighbours(
            positions.filter("NOT is_core"), core_points, radius, "cluster_id"
        )
        .groupBy(*_POSITION_COLUMNS, "weight")
        .agg(expr("min(other_cluster_id) AS cluster_id"))
    )
    members = core_points.selectExpr(
        *_POSITION_COLUMNS, "weight", "cluster_id", "'core' AS role"
    ).unionByName(border_points.withColumn("role", lit("border")))
    members = stage(members)
    cluster_sizes = members.groupBy("cluster_id").agg(expr("sum(weight) AS n_points"))
    return points.join(
        skew_join(members, cluster_sizes, ["cluster_id"]), _POSITION_COLUMNS, "left"
    ).selectExpr("id", "coalesce(role, 'isolated') AS role", "cluster_id", "n_points")


def _within_radius_sql(radius: float, dx: str, dy: str) -> str:
    return f"({dx}) * ({dx}) + ({dy}) * ({dy}) <= {radius * radius}D"


def _explode_to_nearby_squares(df: DataFrame) -> DataFrame:
    """Explode each row to every square ``other_sx, other_sy`` that may lie within the radius."""
    exploded_x = df.selectExpr("*", "explode(sequence(sx - 2, sx + 2)) AS other_sx")
    return exploded_x.selectExpr("*", "explode(sequence(sy - 2, sy + 2)) AS other_sy")


def _select_with_other_prefix(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(
        *(f"{name} AS other_{name}" for name in (*_SQUARE_COLUMNS, *columns))
    )


def _join_neighbours(
    sparse_positions: DataFrame, candidates: DataFrame, radius: float, column: str
) -> DataFrame:
    """Join positions in sparse squares to their neighbours.

    Fan-out is bounded because any position has only a few such positions nearby.
    """
    candidates = _select_with_other_prefix(candidates, *_POSITION_COLUMNS, column)
    pairs = _explode_to_nearby_squares(sparse_positions).join(
        candidates, ["other_sx", "other_sy"]
    )
    return pairs.filter(_within_radius_sql(radius, "x - other_x", "y - other_y"))


def _classify_positions(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Return each distinct position with its square, ``weight``, ``first_id`` and ``is_core``."""
    side_length = radius * _SQUARE_SIDE_FACTOR
    positions = (
        points.groupBy(*_POSITION_COLUMNS)
        .agg(expr("count(*) AS weight"), expr("min(id) AS first_id"))
        .selectExpr(
            "*", f"floor(x / {side_length}D) AS sx", f"floor(y / {side_length}D) AS sy"
        )
    )
    positions = stage(positions)
    sparse_squares = (
        positions.groupBy(*_SQUARE_COLUMNS)
        .agg(expr("sum(weight) AS n"))
        .filter(f"n < {min_points}")
    )
    non_core = (
        _join_neighbours(
            skew_join(positions, sparse_squares, _SQUARE_COLUMNS, "left_semi"),
            positions,
            radius,
            "weight",
        )
        .groupBy("first_id")
        .agg(expr("sum(other_weight) AS n"))
        .filter(f"n < {min_points}")
    )
    joined = positions.join(non_core, "first_id", "left")
    return stage(joined.selectExpr("* EXCEPT (n)", "n IS NULL AS is_core"))


def _find_linked_squares(core_points: DataFrame, radius: float) -> DataFrame:
    """Return the pairs ``u, v`` of squares that contain neighbouring core points.

    The extreme points of two squares confirm most links, and their bounding boxes rule out most
    other pairs. The remaining pairs are compared point by point, using only the points within
    ``radius`` of the other square's bounding box.
    """
    # The westernmost, easternmost, southernmost and northernmost points of a square.
    extreme_points = (
        f"{agg}_by(struct(x, y), {axis})" for axis in "xy" for agg in ("min", "max")
    )
    squares = core_points.groupBy(*_SQUARE_COLUMNS, "node").agg(
        expr(f"array({', '.join(extreme_points)}) AS rim")
    )

    def bbox_within_radius_sql(
        west: str, east: str, south: str, north: str, extremes: str
    ) -> str:
        dx = f"greatest({west} - {extremes}[1].x, {extremes}[0].x - {east}, 0D)"
        return _within_radius_sql(
            radius,
            dx,
            f"greatest({south} - {extremes}[3].y, {extremes}[2].y - {north}, 0D)",
        )

    within_radius = _within_radius_sql(radius, "p.x - q.x", "p.y - q.y")
    pairs = stage(
        _explode_to_nearby_squares(squares)
        .join(
            _select_with_other_prefix(squares, "node", "rim"), ["other_sx", "other_sy"]
        )
        .filter("node < other_node")
        .filter(
            bbox_within_radius_sql(
                "rim[0].x", "rim[1].x", "rim[2].y", "rim[3].y", "other_rim"
            )
        )
        .selectExpr(
            "node AS u", "other_node AS v", "rim AS u_rim", "other_rim AS v_rim"
        )
        .selectExpr(
            "*", f"exists(u_rim, p -> exists(v_rim, q -> {within_radius})) AS is_proven"
        )
    )

    def get_candidate_points(side: str, other_side: str) -> DataFrame:
        members = pairs.filter("NOT is_proven").join(
            core_points.selectExpr(f"node AS {side}", *_POSITION_COLUMNS), side
        )
        candidates = members.filter(
            bbox_within_radius_sql("x", "x", "y", "y", f"{other_side}_rim")
        )
        return candidates.selectExpr("u", "v", f"x AS {side}_x", f"y AS {side}_y")

    join_condition = expr(
        f"u = same_u AND v = same_v AND {_within_radius_sql(radius, 'u_x - v_x', 'u_y - v_y')}"
    )
    v_points = get_candidate_points("v", "u").toDF("same_u", "same_v", "v_x", "v_y")
    verified_pairs = (
        get_candidate_points("u", "v")
        .join(v_points, join_condition, "left_semi")
        .select("u", "v")
        .distinct()
    )
    return pairs.filter("is_proven").select("u", "v").unionByName(verified_pairs)
