"""Feature engineering for the models. Every column named ``p_*`` is a predictor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roofmatch.functions import geometry
from roofmatch.operators.comparison import Comparison
from roofmatch.operators.skew import skew_join
from roofmatch.storage.scratch import stage

PREDICTOR_PREFIX = "p_"

# Side length of a grid square. A point's neighbourhood is the 3x3 block of squares around it.
_GRID_SIZE_METRES = 60


def add_shape_predictors(features: DataFrame) -> DataFrame:
    """Add predictors for the size, compactness and complexity of each geometry."""
    outline_cols = {
        "sides": geometry.edge_lengths("geom"),
        "p_perimeter": geometry.length("geom"),
    }
    return features.withColumns(outline_cols).selectExpr(
        "* EXCEPT (sides)",
        "area AS p_area",
        "try_divide(16 * area, p_perimeter * p_perimeter) AS p_compactness",
        "array_max(sides) AS p_longest_side",
        "try_divide(area, array_max(sides)) AS p_breadth",
        "size(sides) AS p_sides",
        "size(flatten(geom.parts)) AS p_rings",
    )


def add_neighbourhood_predictors(
    rows: DataFrame, neighbours: DataFrame, name: str, **measures: str
) -> DataFrame:
    """Add the count of ``neighbours`` around each row's ``x, y`` and the mean of each measure.

    Sums are pre-aggregated per grid square and replicated to adjacent squares to avoid a pairwise join.
    """
    grid_cols = {
        f"square_{axis}": F.expr(f"floor({axis} / {_GRID_SIZE_METRES})")
        for axis in "xy"
    }
    sum_exprs = (
        F.expr(f"sum({expr}) AS {measure}") for measure, expr in measures.items()
    )
    grid_sums = (
        neighbours.withColumns(grid_cols)
        .groupBy(*grid_cols)
        .agg(F.expr("count(*) AS n"), *sum_exprs)
    )
    for column in grid_cols:
        grid_sums = grid_sums.withColumn(
            column, F.expr(f"explode(sequence({column} - 1, {column} + 1))")
        )
    mean_exprs = (
        F.expr(f"sum({measure}) / sum(n) AS p_{name}_{measure}") for measure in measures
    )
    neighbourhood_stats = grid_sums.groupBy(*grid_cols).agg(
        F.expr(f"sum(n) AS p_{name}"), *mean_exprs
    )
    return skew_join(
        rows.withColumns(grid_cols), neighbourhood_stats, list(grid_cols), "left"
    ).drop(*grid_cols)


def add_footprint_predictors(
    rows: DataFrame, footprints: DataFrame, **measures: str
) -> DataFrame:
    """Add predictors derived from the geometry of each footprint and of nearby footprints."""
    measures = {"log_area": "log1p(area)", **measures}
    return add_neighbourhood_predictors(
        add_shape_predictors(rows), footprints, "footprints", **measures
    )


def build_map_predictors(comparison: Comparison) -> DataFrame:
    """Return each footprint with predictors for geometry, building overlap and local map coverage."""
    overlap_stats = (
        comparison.overlaps()
        .groupBy(F.expr("footprint_shape AS shape_id"))
        .agg(
            F.expr("count(*) AS p_touching"),
            F.expr("max(iou) AS p_best_iou"),
            F.expr("sum(detected_share) AS p_covered"),
        )
    )
    footprints = stage(
        skew_join(comparison.footprints, overlap_stats, ["shape_id"], "left")
    )
    predictors_df = add_footprint_predictors(
        footprints, footprints, touching="int(p_touching IS NOT NULL)"
    )
    return add_neighbourhood_predictors(
        predictors_df, comparison.buildings, "buildings"
    )


def build_pair_predictors(comparison: Comparison) -> DataFrame:
    """Return match predictors for each intersecting ``line_id, way_id`` pair.

    These describe the pair's own overlap and how it compares with competing candidates.
    """
    pairs = overlaps = comparison.overlaps()
    for side in ("footprint", "building"):
        candidate_stats = overlaps.groupBy(f"{side}_shape").agg(
            F.expr(f"count(*) AS p_{side}_partners"), F.expr(f"max(iou) AS {side}_best")
        )
        pairs = skew_join(pairs, candidate_stats, [f"{side}_shape"])
    return comparison.per_pair(pairs).selectExpr(
        "line_id",
        "way_id",
        "iou AS p_iou",
        "detected_share AS p_detected_share",
        "mapped_share AS p_mapped_share",
        "building_area AS p_building_area",
        "int(holds_centroid) AS p_holds_centroid",
        "log1p(footprint_area) - log1p(building_area) AS p_size_ratio",
        "abs(log1p(footprint_area) - log1p(building_area)) AS p_size_mismatch",
        "hypot(dx, dy) AS p_shift",
        "p_footprint_partners",
        "p_building_partners",
        "footprint_best - iou AS p_footprint_prefers_another",
        "building_best - iou AS p_building_prefers_another",
    )
