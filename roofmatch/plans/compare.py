"""Queries for the footprint-to-map comparison and each of its intermediate steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roofmatch.functions.grid import CELL_COLUMNS
from roofmatch.operators.comparison import Comparison
from roofmatch.operators.cover import explode_to_cells
from roofmatch.operators.skew import skew_join
from roofmatch.plans import inputs
from roofmatch.sources import DETECTED, MAPPED

ROW_COLUMNS = (*CELL_COLUMNS, "source", "id", "name", "building_type")


def diff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the buildings in each grid cell as detected only, mapped only, or in both sources."""
    return inputs.comparison(spark, data_dir).rows().select(*ROW_COLUMNS)


def diff_keep_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-cell comparison with match outcomes, including unresolved mapped buildings."""
    diff_df = inputs.comparison(spark, data_dir).rows(keep_unresolved=True)
    return diff_df.select(
        *CELL_COLUMNS, "source", "id", "outcome", "name", "building_type"
    )


def diff_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comparison deduplicated by building, with the number of cells each covers."""
    deduplicated = inputs.comparison(spark, data_dir).distinct_rows()
    return deduplicated.select("source", "id", "name", "building_type", "n_cells")


def building_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each feature into one row per grid cell it covers."""
    return explode_to_cells(inputs.features(spark, data_dir)).select(
        "source", "id", *CELL_COLUMNS, "n_cells"
    )


def _aggregate_cell_counts(features: DataFrame) -> DataFrame:
    return (
        explode_to_cells(features)
        .groupBy(*CELL_COLUMNS)
        .agg(
            expr(f"count_if(source = '{DETECTED}') AS n_detected"),
            expr(f"count_if(source = '{MAPPED}') AS n_mapped"),
            expr(f"sum(IF(source = '{DETECTED}', area, 0D)) AS detected_area"),
            expr(f"sum(IF(source = '{MAPPED}', area, 0D)) AS mapped_area"),
        )
    )


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each source's count and area per cell to find dense and single-source cells."""
    coverage_sql = """CASE WHEN n_mapped = 0 THEN 'detected_only' WHEN n_detected = 0 THEN 'mapped_only'
        ELSE 'both_sides' END"""
    counts = _aggregate_cell_counts(inputs.features(spark, data_dir))
    return counts.selectExpr(
        *CELL_COLUMNS, f"{coverage_sql} AS sides", "* EXCEPT (cell_col, cell_row)"
    )


def intersecting_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intersecting footprint-building pairs in each cell."""
    comparison = inputs.comparison(spark, data_dir)
    pairs = comparison.per_pair(comparison.contacts())
    return pairs.select(*CELL_COLUMNS, "line_id", "way_id")


def pair_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct intersecting pair with its overlap metrics and match rule."""
    comparison = inputs.comparison(spark, data_dir)
    return comparison.per_pair(comparison.overlaps()).select(
        "line_id", "way_id", "overlap", "detected_share", "mapped_share", "iou", "rule"
    )


def unmatched_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features in each cell that intersect nothing from the other source.

    ``other_side_present`` indicates whether the other source has any features in that cell.
    """
    comparison = inputs.comparison(spark, data_dir)
    unmatched = comparison.rows().filter("outcome = 'alone'")
    return skew_join(
        unmatched, _aggregate_cell_counts(comparison.features), CELL_COLUMNS
    ).selectExpr(
        *CELL_COLUMNS,
        "source",
        "id",
        "n_detected > 0 AND n_mapped > 0 AS other_side_present",
        "area",
    )


def _get_matches_by_rule(comparison: Comparison, rule: str) -> DataFrame:
    """Return buildings matched by ``rule`` per cell, with their footprints' count and lowest id."""
    outcomes = comparison.verdicts(
        f"sum(n_footprints) FILTER (WHERE rule = '{rule}') AS n_footprints",
        f"min(line_id) FILTER (WHERE rule = '{rule}') AS line_id",
    )
    matched = comparison.per_building(outcomes.filter(f"outcome = '{rule}'"))
    return matched.select(
        *CELL_COLUMNS, "way_id", "n_footprints", "line_id", "best_ratio"
    )


def match_by_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buildings per cell whose centroid lies strictly inside a candidate footprint."""
    return _get_matches_by_rule(inputs.comparison(spark, data_dir), "centroid").drop(
        "best_ratio"
    )


def match_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buildings per cell with no centroid match that cover over 75% of a footprint."""
    return _get_matches_by_rule(inputs.comparison(spark, data_dir), "area")


def tag_footprints_has_osm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each footprint with an OSM match flag and the matched building's name and type."""
    attributes = ("name", "building_type")
    tagged = inputs.comparison(spark, data_dir, "region_id").tagged_footprints(
        *attributes
    )
    return tagged.selectExpr(
        "id AS line_id",
        "region_id",
        "has_osm",
        "n_touching",
        "n_matched",
        "way_id",
        *attributes,
    )
