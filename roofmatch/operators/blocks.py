"""Group intersecting polygons into blocks and compute the union area of each block."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead

from roofmatch.functions import overlay
from roofmatch.operators.components import connected_components
from roofmatch.operators.cover import explode_to_cells
from roofmatch.operators.spatial_join import find_intersections_within
from roofmatch.storage.scratch import stage


def find_blocks(polygons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``shape_id, block`` per distinct shape, and ``block, area`` for each block's union.

    Intersecting shapes belong to the same block. Area is the integral of y along the boundary, and
    the boundary of a union consists of the segments that no other member covers. The union area is
    therefore the sum of the member areas minus the integral over the covered segments, which
    avoids collecting a block's geometry in a single task.
    """
    intersections = stage(find_intersections_within(explode_to_cells(polygons)))
    edges = intersections.selectExpr("a.shape_id AS u", "b.shape_id AS v")
    components = connected_components(edges).withColumnRenamed("node", "shape_id")
    shapes = (
        polygons.groupBy("shape_id")
        .agg(expr("max(area) AS area"))
        .join(components, "shape_id", "left")
        .join(_integrate_covered_boundaries(intersections), "shape_id", "left")
    )
    shapes = stage(shapes.selectExpr("*", "coalesce(component, shape_id) AS block"))
    # A block's sum(run) is zero up to rounding error, which its distance from y = 0 would amplify.
    area = expr("sum(area) - greatest(sum(integral) - sum(run) * min(y), 0D) AS area")
    return shapes.select("shape_id", "block"), shapes.groupBy("block").agg(area)


def _integrate_covered_boundaries(intersections: DataFrame) -> DataFrame:
    """Integrate over the boundary segments of each shape that lie inside other shapes.

    Returns their signed x extent ``run``, the ``integral`` of y and the minimum ``y``. Along an
    edge, the number of enclosing shapes changes wherever another edge starts or stops being above
    it. If two edges coincide, the one with the higher shape id is treated as above.
    """
    symmetric_pairs = intersections.selectExpr(
        "stack(2, a, b, true, b, a, false) AS (own, other, yields)"
    )
    segments_below = overlay.edge_segments_below("own.geom", "other.geom", "yields")
    edge_key = ["shape_id", "x1", "y1", "x2", "y2"]
    sweep_events = (
        symmetric_pairs.withColumn("stretches", segments_below)
        .selectExpr("own.shape_id", "inline(stretches)")
        .selectExpr(
            *edge_key, "stack(2, west, winding, east, -winding) AS (at_x, step)"
        )
    )
    # A pair that shares several cells is counted in each, which doesn't change where depth is 0.
    depth_changes = (
        sweep_events.groupBy(*edge_key, "at_x")
        .agg(expr("sum(step) AS step"))
        .filter("step != 0")
    )
    edge_window = Window.partitionBy(*edge_key).orderBy("at_x")
    window_columns = {
        "depth": F.sum("step").over(edge_window),
        "next_x": lead("at_x").over(edge_window),
    }
    return (
        depth_changes.withColumns(window_columns)
        .filter("depth > 0")
        .selectExpr(
            "shape_id",
            "signum(x2 - x1) * (next_x - at_x) AS run",
            "y1 + ((at_x - x1) + (next_x - x1)) / (2 * (x2 - x1)) * (y2 - y1) AS y",
        )
        .groupBy("shape_id")
        .agg(
            expr("sum(run) AS run"),
            expr("sum(run * y) AS integral"),
            expr("min(y) AS y"),
        )
    )
