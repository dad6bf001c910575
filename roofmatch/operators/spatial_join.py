"""Spatial join: find candidate pairs by bounding box, then compute their exact spatial relations.

Three techniques limit skew:

* Duplicate geometries count as one shape, and callers join the result back to features on
  ``shape_id``. Hot shapes (those with many duplicates) are detected from ids alone and deduplicated
  before the shuffle. Other duplicates are merged within the join's partitions, so geometry is
  shuffled and sorted only once.
* The join key is a 76 m grid square rather than the 10 km cell, so a dense cell is spread over
  thousands of keys. A square fits at most a few hundred buildings.
* The few wide shapes that would cover many such squares are joined on 1.2 km squares, salted by the
  shape on the other side. Other shapes enter this salted join only in cells with a wide shape.

Most shapes in cells that are empty on the other side are pruned before the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from roofmatch.functions import grid, overlay
from roofmatch.functions.geometry import BBOX_COLUMNS
from roofmatch.functions.grid import CELL_COLUMNS, CELL_ZOOM, WORLD_SIZE_METRES
from roofmatch.storage.scratch import broadcast_if_small, stage_and_count
from roofmatch.storage.sieve import BloomFilter

FINE_ZOOM = 19
COARSE_ZOOM = 15
# A shape is *wide* if its bounding box covers more than about this many fine squares.
MAX_FINE_SQUARES = 64

N_SALTS = 8
# A shape with at least this many duplicates is *hot*. The hottest are broadcast, at 50 bytes each.
HOT_SHAPE_THRESHOLD = 32
_MAX_HOT_SHAPES = 200_000

# Each pair joins on exactly one salt (the ``lane`` column). Salt 0 joins two non-wide shapes on fine
# squares. On coarse squares, positive salts join a wide a with any b, using the hash of b, and
# negative salts join a wide b with a non-wide a, using the hash of a.
_SALT_SQL = f"1 + int(pmod(xxhash64(shape_id), {N_SALTS}))"
_JOIN_SALTS_SQL = {
    "a": f"""CASE WHEN is_wide THEN sequence(1, {N_SALTS})
        WHEN near_wide THEN array(0, -({_SALT_SQL})) ELSE array(0) END""",
    "b": f"""CASE WHEN is_wide THEN array_append(sequence(-{N_SALTS}, -1), {_SALT_SQL})
        WHEN near_wide THEN array(0, {_SALT_SQL}) ELSE array(0) END""",
}
# Map cells to 512 x 512 buckets, so that the set of buckets is small enough to broadcast.
_CELL_BUCKET_SQL = "cell_col % 512 * 512 + cell_row % 512 AS folded_cell"
_SHAPE_COLUMNS_SQL = ", ".join(["geom", "area", "x", "y", "n_cells", *BBOX_COLUMNS])


def find_candidate_pairs(
    a: DataFrame, b: DataFrame, scope_cols: Sequence[str] = (), margin: float = 0.0
) -> DataFrame:
    """Pair deduplicated shapes in the same cell whose bounding boxes are within ``margin`` metres.

    Both inputs must be features exploded to cells, side ``a`` with the same margin. ``scope_cols``
    are additional join keys. Each pair is returned once per cell, as structs ``a`` and ``b``
    containing ``shape_id, id, n_copies, geom, area, x, y, n_cells`` and the bounding box.
    """
    bboxes_intersect = " AND ".join(
        f"a.{axis}min - {margin}D <= b.{axis}max AND b.{axis}min <= a.{axis}max + {margin}D"
        for axis in "xy"
    )
    in_first_common_square = (
        "(a_westmost OR b_westmost) AND (a_northmost OR b_northmost)"
    )
    shared_cells = broadcast(_find_shared_cells(a, b, margin))
    a, b = (
        _deduplicate_hot_shapes(side, scope_cols).join(shared_cells, "folded_cell")
        for side in (a, b)
    )
    # Force a sort-merge join: size estimates ignore the explodes and could trigger a broadcast.
    left = _prepare_join_side(a, "a", scope_cols, margin).hint("merge")
    right = _prepare_join_side(b, "b", scope_cols, 0.0).drop(*CELL_COLUMNS)
    pairs = left.join(right, ["square", *scope_cols]).filter(
        f"{bboxes_intersect} AND {in_first_common_square}"
    )
    return pairs.selectExpr(*scope_cols, *CELL_COLUMNS, "a", "b")


def find_intersecting_bboxes(cell_features: DataFrame, bboxes: DataFrame) -> DataFrame:
    """Return the ``id`` of each box that intersects a feature's bounding box. Ids may repeat."""
    null_columns = (
        f"double(NULL) AS {name}" for name in ("geom", "area", "x", "y", "n_cells")
    )
    cell_bboxes = (
        bboxes.withColumns(grid.bbox_to_tile_range(CELL_ZOOM))
        .selectExpr(
            "*", "explode(sequence(first_col, last_col)) AS cell_col", "id AS shape_id"
        )
        .selectExpr(
            "*", "explode(sequence(first_row, last_row)) AS cell_row", *null_columns
        )
    )
    return find_candidate_pairs(cell_features, cell_bboxes).select("b.id")


def find_nearby_ids(cell_features: DataFrame, query_features: DataFrame) -> DataFrame:
    """Return the ``id`` of features whose bounding box intersects a query feature's in their cell.

    ``query_features`` should be small. Bounds are floored to whole metres, so near misses may be
    included. No geometry is shuffled, nor are most boxes in squares without a query feature.
    """
    # Salt 1 is for wide query features, and salt 2 joins the other query features to wide features.
    query_bboxes = _index_bboxes_by_square(
        query_features, "IF(is_wide, array(1), array(0, 2))"
    ).drop("id")
    bboxes = _index_bboxes_by_square(
        cell_features, "IF(is_wide, array(1, 2), array(0, 1))"
    )
    query_bboxes, n_query_bboxes = stage_and_count(query_bboxes)
    if bloom_filter := BloomFilter.unless_few(query_bboxes, "square", n_query_bboxes):
        bboxes = bloom_filter.passed(bboxes)
    overlap_conditions = (
        f"a.{axis}min <= b.{axis}max AND b.{axis}min <= a.{axis}max" for axis in "xy"
    )
    join_condition = expr(" AND ".join(["a.square = b.square", *overlap_conditions]))
    nearby = bboxes.alias("a").join(
        broadcast_if_small(query_bboxes, n_query_bboxes).alias("b"),
        join_condition,
        "left_semi",
    )
    return nearby.select("id").distinct()


def _index_bboxes_by_square(cell_features: DataFrame, salts_sql: str) -> DataFrame:
    floored_bounds = (f"floor({name}) AS {name}" for name in BBOX_COLUMNS)
    return _explode_to_squares(cell_features, salts_sql, 0.0).selectExpr(
        "square", "id", *floored_bounds
    )


def _deduplicate_hot_shapes(
    cell_features: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Keep only the lowest id of each hot shape, and add ``n_copies`` and ``folded_cell``."""
    shape_keys = ["shape_id", *scope_cols, *CELL_COLUMNS]
    cell_features = cell_features.select(
        *shape_keys, "id", *_SHAPE_COLUMNS_SQL.split(", ")
    )
    duplicate_counts = cell_features.groupBy(*shape_keys).agg(
        expr("count(*) AS n_copies"), expr("min(id) AS pile_id")
    )
    hot_shapes = (
        duplicate_counts.filter(f"n_copies >= {HOT_SHAPE_THRESHOLD}")
        .orderBy(desc("n_copies"))
        .limit(_MAX_HOT_SHAPES)
    )
    deduplicated = cell_features.join(broadcast(hot_shapes), shape_keys, "left").filter(
        "id = coalesce(pile_id, id)"
    )
    return deduplicated.fillna({"n_copies": 1}).selectExpr("*", _CELL_BUCKET_SQL)


def _is_wide_sql(margin: float) -> str:
    square_size = WORLD_SIZE_METRES / 2**FINE_ZOOM
    n_cols, n_rows = (
        f"(({axis}max - {axis}min + 2 * {margin}D) / {square_size}D + 1)"
        for axis in "xy"
    )
    return f"{n_cols} * {n_rows} > {MAX_FINE_SQUARES}"


def _find_shared_cells(a: DataFrame, b: DataFrame, margin: float) -> DataFrame:
    """Return each ``folded_cell`` present on both sides, and whether each has a wide shape in it."""
    a = a.selectExpr(
        _CELL_BUCKET_SQL, f"{_is_wide_sql(margin)} AS is_wide", "true AS is_a"
    )
    b = b.selectExpr(
        _CELL_BUCKET_SQL, f"{_is_wide_sql(0.0)} AS is_wide", "false AS is_a"
    )
    return (
        a.unionByName(b)
        .groupBy("folded_cell")
        .agg(
            expr("bool_or(is_wide AND NOT is_a) AS a_near_wide"),
            expr("bool_or(is_wide AND is_a) AS b_near_wide"),
            expr("min(is_a) != max(is_a) AS is_shared"),
        )
        .filter("is_shared")
    )


def _explode_to_squares(shapes: DataFrame, salts_sql: str, margin: float) -> DataFrame:
    """Return one row per shape, salt and ``square`` that its bounding box covers within the cell."""
    squares_per_axis = 1 << (FINE_ZOOM - CELL_ZOOM)
    tile_range = grid.bbox_to_tile_range(FINE_ZOOM, margin)
    clamped_range = {
        f"{bound}_{axis}": expr(
            f"""least(greatest({bound}_{axis}, cell_{axis} * {squares_per_axis}),
            (cell_{axis} + 1) * {squares_per_axis} - 1)"""
        )
        for bound in ("first", "last")
        for axis in ("col", "row")
    }
    west, east, north, south = (
        f"shiftright({name}, IF(lane = 0, 0, {FINE_ZOOM - COARSE_ZOOM}))"
        for name in tile_range
    )
    return (
        shapes.withColumns(tile_range)
        .withColumns(clamped_range)
        .selectExpr("*", f"{_is_wide_sql(margin)} AS is_wide")
        .selectExpr("*", f"explode({salts_sql}) AS lane")
        .selectExpr("*", f"explode(sequence({west}, {east})) AS col")
        .selectExpr("*", f"explode(sequence({north}, {south})) AS row")
        .selectExpr(
            "*",
            f"shiftleft(shiftleft(bigint(lane), {FINE_ZOOM}) + col, {FINE_ZOOM}) + row AS square",
            f"col = {west} AS westmost",
            f"row = {north} AS northmost",
        )
    )


def _prepare_join_side(
    shapes: DataFrame, side: str, scope_cols: Sequence[str], margin: float
) -> DataFrame:
    """Explode one side of the join to grid squares and deduplicate shapes within each square."""
    shapes = shapes.withColumnRenamed(f"{side}_near_wide", "near_wide")
    exploded = _explode_to_squares(shapes, _JOIN_SALTS_SQL[side], margin).selectExpr(
        "square",
        *scope_cols,
        "shape_id",
        "id",
        "n_copies",
        f"""struct({_SHAPE_COLUMNS_SQL}, cell_col, cell_row,
            westmost AS {side}_westmost, northmost AS {side}_northmost) AS shape""",
    )
    # This aggregation sorts by its keys, so the join reuses its partitioning and sort order.
    deduplicated = (
        exploded.repartition("square", *scope_cols)
        .groupBy("square", *scope_cols, "shape_id")
        .agg(
            *map(
                expr,
                ["min(id) AS id", "sum(n_copies) AS n_copies", "first(shape) AS shape"],
            )
        )
    )
    return deduplicated.select("*", "shape.*").selectExpr(
        "square",
        f"{side}_westmost",
        f"{side}_northmost",
        *scope_cols,
        *CELL_COLUMNS,
        f"struct(shape_id, id, n_copies, {_SHAPE_COLUMNS_SQL}) AS {side}",
    )


def with_spatial_relations(candidates: DataFrame) -> DataFrame:
    """Add the spatial relations between the two shapes of each candidate pair.

    ``intersects`` includes touching. ``holds_centroid`` is true if the centroid of ``b`` lies
    strictly inside ``a``. ``overlap`` is the intersection area. ``may_recur`` is true if both shapes
    span multiple cells, so the pair may be duplicated in another cell.
    """
    pairs = candidates.withColumn(
        "relation", overlay.relation("a.geom", "b.geom", "b.x", "b.y")
    )
    return pairs.selectExpr(
        "* EXCEPT (relation)",
        "relation.intersects",
        "relation.holds_point AS holds_centroid",
        "least(relation.overlap, a.area, b.area) AS overlap",
        "a.n_cells > 1 AND b.n_cells > 1 AS may_recur",
    )


def find_intersections(
    a: DataFrame, b: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return intersecting pairs of per-cell features with their spatial relations, once per cell."""
    return with_spatial_relations(find_candidate_pairs(a, b, scope_cols)).filter(
        "intersects"
    )


def find_intersections_within(
    cell_features: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Self-join to find intersections of different shapes, once per unordered pair and cell."""
    candidates = find_candidate_pairs(cell_features, cell_features, scope_cols).filter(
        "a.shape_id < b.shape_id"
    )
    return with_spatial_relations(candidates).filter("intersects")


def deduplicate_pairs(cell_pairs: DataFrame, pair_keys: Sequence[str]) -> DataFrame:
    """Drop the cell columns and deduplicate staged pairs, shuffling only ``may_recur`` rows."""
    pairs = cell_pairs.drop(*CELL_COLUMNS)
    deduplicated = pairs.filter("may_recur").dropDuplicates(list(pair_keys))
    return pairs.filter("NOT may_recur").unionByName(deduplicated).drop("may_recur")
