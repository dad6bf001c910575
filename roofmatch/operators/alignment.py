"""Per-cell translation that aligns one point set with another (iterative closest point)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from roofmatch.functions import geometry, grid
from roofmatch.functions.grid import CELL_COLUMNS, CELL_ZOOM
from roofmatch.functions.tile_runs import tile_count, tile_runs
from roofmatch.operators.skew import skew_join
from roofmatch.storage.scratch import stage, stage_keys, stage_concurrently

_BUCKET_COLUMNS = ["bucket_x", "bucket_y"]


def estimate_cell_shifts(
    source: DataFrame, target: DataFrame, radius: float, n_iterations: int
) -> DataFrame:
    """Return ``n_points, n_pairs, dx, dy`` and ``residual`` for each cell of the ``source`` points.

    Both inputs have ``id, x, y``. Each iteration applies the cell's current shift to every source
    point and matches it to the nearest target point within ``radius``, breaking ties by lowest id.
    The new shift is the mean offset of the cell's pairs, or is unchanged if it has none.
    ``residual`` is the mean distance of the final pairs after the final shift. Points are first
    aggregated by position.
    """
    positions = source.groupBy("x", "y").agg(expr("count(*) AS weight"))
    positions, targets = stage_concurrently(
        positions.withColumns(grid.point_to_cell()),
        _bucket_target_points(target, radius),
    )

    pairs = _with_nearest_offsets(
        positions.selectExpr("*", "0D AS dx", "0D AS dy"), targets, radius
    )
    for _ in range(n_iterations - 1):
        shifts = stage_keys(
            _aggregate_cell_offsets(pairs).select(*CELL_COLUMNS, "dx", "dy")
        )
        pairs = _with_nearest_offsets(
            positions.join(shifts, CELL_COLUMNS), targets, radius
        )

    pairs = stage(pairs)
    return (
        skew_join(pairs.drop("dx", "dy"), _aggregate_cell_offsets(pairs), CELL_COLUMNS)
        .groupBy(*CELL_COLUMNS, "n_points", "n_pairs", "dx", "dy")
        .agg(
            expr(
                "try_divide(sum(weight * hypot(gap_x - dx, gap_y - dy)), n_pairs) AS residual"
            )
        )
    )


def apply_cell_shifts(features: DataFrame, shifts: DataFrame) -> DataFrame:
    """Translate each feature by the ``dx, dy`` of the cell that contains its centroid."""
    shifted_columns = {
        name: expr(f"{name} + d{name[0]}")
        for name in ("x", "y", *geometry.BBOX_COLUMNS)
    }
    return (
        features.withColumns(grid.point_to_cell())
        .join(stage_keys(shifts.select(*CELL_COLUMNS, "dx", "dy")), CELL_COLUMNS)
        .withColumns(
            {
                **shifted_columns,
                "geom": geometry.map_positions("geom", "p.x + dx", "p.y + dy"),
            }
        )
        .withColumn("cells", tile_runs("geom", lit(CELL_ZOOM)))
        .withColumn("n_cells", tile_count("cells"))
        .select(*features.columns)
    )


def _bucket_index_sql(value: str, radius: float) -> str:
    return f"floor(({value}) / {4 * radius}D)"


def _bucket_target_points(points: DataFrame, radius: float) -> DataFrame:
    """Replicate each distinct target position to every bucket within ``radius`` on both axes."""
    targets = (
        points.groupBy("x", "y")
        .agg(expr("min(id) AS id"))
        .toDF("to_x", "to_y", "to_id")
    )
    for axis in "xy":
        first, last = (
            _bucket_index_sql(f"to_{axis} {sign} {radius}D", radius) for sign in "-+"
        )
        targets = targets.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS from_{axis}"
        )
    return targets


def _with_nearest_offsets(
    positions: DataFrame, targets: DataFrame, radius: float
) -> DataFrame:
    """Add the offset ``gap_x, gap_y`` from each unshifted position to its match; null if none."""
    buckets = (
        f"{_bucket_index_sql(f'{axis} + d{axis}', radius)} AS bucket_{axis}"
        for axis in "xy"
    )
    distance = "sqrt(pow(to_x - (x + dx), 2) + pow(to_y - (y + dy), 2))"
    join_condition = expr(
        f"bucket_x = from_x AND bucket_y = from_y AND {distance} <= {radius}D"
    )
    return (
        positions.selectExpr("*", *buckets)
        .join(targets, join_condition, "left")
        .groupBy(*_BUCKET_COLUMNS, *positions.columns)
        .agg(expr(f"min(struct({distance}, to_id, to_x, to_y)) AS partner"))
        .selectExpr(
            *positions.columns, "partner.to_x - x AS gap_x", "partner.to_y - y AS gap_y"
        )
    )


def _aggregate_cell_offsets(pairs: DataFrame) -> DataFrame:
    n_pairs = "sum(IF(gap_x IS NULL, 0, weight))"
    return pairs.groupBy(*CELL_COLUMNS).agg(
        expr("sum(weight) AS n_points"),
        expr(f"{n_pairs} AS n_pairs"),
        expr(f"coalesce(try_divide(sum(weight * gap_x), {n_pairs}), max(dx)) AS dx"),
        expr(f"coalesce(try_divide(sum(weight * gap_y), {n_pairs}), max(dy)) AS dy"),
    )
