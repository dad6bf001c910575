"""Data quality queries that diagnose mismatches between sources and between grid cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roofmatch.functions import grid
from roofmatch.functions.geometry import MIN_AREA
from roofmatch.functions.grid import CELL_COLUMNS
from roofmatch.operators.alignment import estimate_cell_shifts, apply_cell_shifts
from roofmatch.operators.comparison import AREA_THRESHOLD, Comparison
from roofmatch.operators.components import connected_components
from roofmatch.operators.cover import explode_to_cells
from roofmatch.operators.proximity import with_nearest_building
from roofmatch.operators.skew import skew_join, compute_exact_medians
from roofmatch.operators.spatial_join import find_intersections_within
from roofmatch.plans import inputs
from roofmatch.sources import BOTH, DETECTED, MAPPED
from roofmatch.sources.reviews import get_latest_verdicts
from roofmatch.sources.tables import read_table
from roofmatch.storage.scratch import stage

# Mean distances below this tolerance, in metres, are treated as rounding error.
_ZERO_DISTANCE_TOLERANCE = 0.0001


def cell_border_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features that span multiple cells, flagging those labelled inconsistently."""
    comparison = inputs.comparison(spark, data_dir)
    source_sql = f"IF(source = '{BOTH}', '{MAPPED}', source) AS source"
    cell_outcomes = comparison.rows().selectExpr(source_sql, "id", "n_cells", "outcome")
    return (
        comparison.features.unionByName(cell_outcomes, allowMissingColumns=True)
        .filter("n_cells > 1")
        .groupBy("source", "id", "n_cells")
        .agg(
            expr("int(count_if(outcome != 'alone')) AS n_both"),
            expr("int(count_if(outcome = 'alone')) AS n_alone"),
        )
        .selectExpr("*", "n_cells - n_both - n_alone AS n_dropped")
        .selectExpr("*", "greatest(n_both, n_alone, n_dropped) < n_cells AS conflict")
    )


def merged_and_split_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find footprints that match multiple buildings and buildings that match multiple footprints.

    Duplicate footprints count once, under their lowest id.
    """
    comparison = inputs.comparison(spark, data_dir)
    both_directions_sql = """stack(2, 'merged', line_id, footprint_area, way_id, building_area,
        'split', way_id, building_area, line_id, footprint_area)"""
    return (
        comparison.per_building(comparison.matches())
        .selectExpr(
            f"{both_directions_sql} AS (kind, id, area, partner_id, partner_area)"
        )
        .groupBy("kind", "id")
        .agg(
            expr("count(*) AS n_partners"),
            expr("sort_array(collect_list(partner_id)) AS partner_ids"),
            expr("try_divide(sum(partner_area), max(area)) AS area_ratio"),
        )
        .filter("n_partners > 1")
    )


def overlap_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group intersecting footprints and buildings into connected components to review together."""
    comparison = inputs.comparison(spark, data_dir)
    edges = comparison.contacts().selectExpr(
        f"footprint_shape || binary('{DETECTED}') AS u",
        f"building_shape || binary('{MAPPED}') AS v",
    )
    nodes = comparison.features.selectExpr(
        "source", "id", "shape_id || binary(source) AS node"
    )
    members = stage(
        skew_join(nodes, connected_components(edges), ["node"]).drop("node")
    )
    clusters = members.groupBy("component").agg(
        expr(f"min(IF(source = '{DETECTED}', id, NULL)) AS cluster_id"),
        expr(f"count_if(source = '{DETECTED}') AS n_detected"),
        expr(f"count_if(source = '{MAPPED}') AS n_mapped"),
    )
    cardinality_sql = (
        "IF(n_detected = 1, 'one', 'many') || '_to_' || IF(n_mapped = 1, 'one', 'many')"
    )
    clustered = skew_join(members, clusters, ["component"])
    return clustered.selectExpr("* EXCEPT (component)", f"{cardinality_sql} AS shape")


def same_source_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping pairs within each source, such as duplicate imports or detections."""
    features = inputs.comparison(spark, data_dir).features.filter(
        f"area >= {MIN_AREA}D"
    )
    shape_columns = ("a.shape_id AS a_shape", "b.shape_id AS b_shape")
    distinct_shape_pairs = (
        find_intersections_within(explode_to_cells(features), ["source"])
        .filter(f"overlap >= {MIN_AREA}D")
        .selectExpr(
            "source",
            *shape_columns,
            "overlap",
            "overlap / least(a.area, b.area) AS share",
        )
        .dropDuplicates(["source", "a_shape", "b_shape"])
    )
    duplicate_shape_pairs = (
        features.groupBy("source", "shape_id")
        .agg(expr("count(*) AS n_copies"), expr("max(area) AS area"))
        .filter("n_copies > 1")
        .selectExpr("source", "shape_id", "shape_id", "area", "1D")
    )
    pairs = distinct_shape_pairs.union(duplicate_shape_pairs)
    for side in "ab":
        ids = features.selectExpr(
            "source", f"shape_id AS {side}_shape", f"id AS {side}_id"
        )
        pairs = pairs.join(ids, [f"{side}_shape", "source"])
    return pairs.filter("a_shape != b_shape OR a_id < b_id").selectExpr(
        "source",
        "least(a_id, b_id) AS id_a",
        "greatest(a_id, b_id) AS id_b",
        "overlap",
        "share",
        f"share > {AREA_THRESHOLD}D AS duplicate",
    )


def nearest_mapped_building(
    spark: SparkSession, data_dir: str, radius: float = 50.0
) -> DataFrame:
    """Find the nearest mapped building within ``radius`` of each unmapped footprint.

    This helps distinguish positional offsets from buildings missing from the map.
    """
    comparison = inputs.comparison(spark, data_dir)
    nearest = with_nearest_building(
        stage(comparison.unmapped()), comparison.buildings, radius
    )
    return nearest.selectExpr("id AS line_id", "way_id", "distance", "n_nearby")


def imagery_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median footprint-to-map offset per cell, using only unambiguous matches."""
    matches = inputs.comparison(spark, data_dir).matches()
    pairs = matches.filter("n_footprints = 1 AND n_buildings = 1")
    for id_column in ("line_id", "way_id"):
        ambiguous_ids = matches.groupBy(id_column).count().filter("count > 1")
        pairs = skew_join(pairs, ambiguous_ids, [id_column], "left_anti")
    shifts = pairs.withColumns(grid.point_to_cell())
    shifts = stage(
        shifts.selectExpr(*CELL_COLUMNS, "dx", "dy", "hypot(dx, dy) AS distance")
    )
    offsets = compute_exact_medians(shifts, CELL_COLUMNS, ["dx", "dy", "distance"])
    return offsets.withColumnRenamed("group_size", "n_pairs")


def align_imagery(
    spark: SparkSession, data_dir: str, radius: float = 15.0, iterations: int = 5
) -> DataFrame:
    """Estimate the per-cell shift that best aligns footprints to the map, even without matches."""
    comparison = inputs.comparison(spark, data_dir)
    return estimate_cell_shifts(
        comparison.footprints, comparison.buildings, radius, iterations
    ).selectExpr(
        *CELL_COLUMNS,
        "n_points AS n_footprints",
        "n_pairs",
        "dx",
        "dy",
        f"IF(residual < {_ZERO_DISTANCE_TOLERANCE}D, 0D, residual) AS residual",
    )


def match_gain_from_alignment(
    spark: SparkSession, data_dir: str, radius: float = 15.0, iterations: int = 5
) -> DataFrame:
    """Count matched footprints per cell before and after applying the ``align_imagery`` shift.

    A clear increase indicates that the imagery, rather than the map, is misaligned in that cell.
    """
    comparison = inputs.comparison(spark, data_dir)
    footprints = comparison.footprints
    buildings = comparison.buildings
    shifted = stage(
        apply_cell_shifts(
            footprints, estimate_cell_shifts(footprints, buildings, radius, iterations)
        )
    )
    tagged_after_shift = Comparison(shifted, buildings).tagged_footprints()
    return (
        comparison.tagged_footprints()
        .join(tagged_after_shift.selectExpr("id", "has_osm AS has_osm_after"), "id")
        .withColumns(grid.point_to_cell())
        .groupBy(*CELL_COLUMNS)
        .agg(
            expr("count(*) AS n_footprints"),
            expr("count_if(has_osm) AS n_matched_before"),
            expr("count_if(has_osm_after) AS n_matched_after"),
        )
    )


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair count and reviewer confirmation rate for each rule, including 'none'."""
    comparison = inputs.comparison(spark, data_dir)
    id_columns = ["line_id", "way_id"]
    labels = get_latest_verdicts(
        read_table(spark, data_dir, "pair_reviews"), id_columns, "same_building"
    )
    shape_columns = ["footprint_shape", "building_shape"]
    for features, id_column, shape_column in zip(
        (comparison.footprints, comparison.buildings), id_columns, shape_columns
    ):
        labels = labels.join(
            features.selectExpr(f"id AS {id_column}", f"shape_id AS {shape_column}"),
            id_column,
        )
    review_counts = labels.groupBy(*shape_columns).agg(
        expr("count(*) AS n_judged"), expr("count_if(label) AS n_confirmed")
    )
    return (
        comparison.overlaps()
        .join(review_counts, shape_columns, "left")
        .groupBy("rule")
        .agg(
            expr("sum(n_footprints * n_buildings) AS n_pairs"),
            expr("coalesce(sum(n_judged), 0) AS n_judged"),
            expr("sum(n_confirmed) / sum(n_judged) AS share_confirmed"),
        )
    )


def vanished_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mapped buildings that match an archived footprint but intersect no current footprint.

    These may have been demolished and are candidates for a ground survey.
    """
    old, new = (
        comparison.labelled_buildings()
        for comparison in inputs.load_old_and_new_comparisons(spark, data_dir)
    )
    no_longer_detected = new.filter("outcome = 'alone'").join(
        old.filter(f"label = '{BOTH}'"), "id", "left_semi"
    )
    return no_longer_detected.selectExpr(
        "id AS way_id", "name", "building_type", "area", "x", "y"
    )
