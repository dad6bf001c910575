"""Queries that ingest and clean both sources and report rejected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when

from roofmatch.functions import geometry, grid, validity
from roofmatch.functions.geometry import BBOX_COLUMNS
from roofmatch.operators.comparison import count_by_value
from roofmatch.operators.copies import assign_stable_ids
from roofmatch.operators.features import validate_outlines, stage_features
from roofmatch.plans import inputs
from roofmatch.sources import MAPPED
from roofmatch.sources.footprints import line_class, parse_lines
from roofmatch.sources.relations import assemble_relation_outlines
from roofmatch.sources.tables import repartition_if_needed
from roofmatch.sources.ways import (
    assemble_geometries,
    get_distinct_ways,
    get_node_positions,
    filter_tagged_buildings,
)
from roofmatch.storage.scratch import new_scratch_path, stage

# DuckDB reference query that the tests use to cross-check ``assemble_ways``.
ASSEMBLED_WAYS_SQL = """
WITH ways AS (SELECT DISTINCT id, nds FROM map_elements WHERE type = 'way'),
nodes AS (
    SELECT DISTINCT id, abs(lat) > 85.05 AS is_polar, 6378137 * radians(lon::DOUBLE) AS x,
        6378137 * ln(tan(pi() / 4 + radians(IF(is_polar, 0, lat::DOUBLE)) / 2)) AS y
    FROM map_elements WHERE type = 'node' AND lon IS NOT NULL AND lat IS NOT NULL),
entries AS (SELECT id, unnest(nds).ref AS ref, generate_subscripts(nds, 1) AS place FROM ways),
stops AS (
    SELECT entries.id, is_polar, x, y,
        sqrt((x - lag(x) OVER along) ^ 2 + (y - lag(y) OVER along) ^ 2) AS step
    FROM entries JOIN nodes ON entries.ref = nodes.id
    WINDOW along AS (PARTITION BY entries.id ORDER BY place)),
found AS (SELECT id, count(*) AS n_found FROM stops GROUP BY id),
measures AS (
    SELECT id, coalesce(sum(step), 0) AS length,
        min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax
    FROM stops GROUP BY id HAVING NOT bool_or(is_polar))
SELECT ways.id AS way_id,
    CASE WHEN n_found = len(nds)
        THEN IF(len(nds) >= 4 AND nds[1] = nds[-1], 'Polygon', 'LineString') END AS gtype,
    coalesce(len(nds), 0)::INT AS n_points, (n_points - coalesce(n_found, 0))::INT AS n_missing,
    length, xmin, ymin, xmax, ymax
FROM ways LEFT JOIN found USING (id)
LEFT JOIN measures ON measures.id = ways.id AND n_found = len(nds)
"""


def read_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid footprints with their geometry type, vertex count and projected bounding box."""
    footprints = stage_features(inputs.load_detected_outlines(spark, data_dir))
    with_point_counts = footprints.withColumn("n_points", geometry.point_count("geom"))
    return with_point_counts.selectExpr(
        "id AS line_id", "source", "geom.gtype", "n_points", *BBOX_COLUMNS
    )


def read_footprint_archives(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the read status, line count, footprint count and area of each downloaded file."""
    lines = validate_outlines(
        parse_lines(inputs.load_archived_lines(spark, data_dir, strict))
    )
    return lines.groupBy("file_name", "status", "entry_name").agg(
        expr("count(line) AS n_lines"),
        expr("count(prepared) AS n_footprints"),
        expr("coalesce(sum(prepared.area), 0D) AS area"),
    )


def audit_footprint_lines(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Count each file's lines by class and quarantine rejected lines in ``output`` for repair."""
    rejected_line_sql = "IF(line_class = 'valid', NULL, line) AS line"
    classified = stage(
        parse_lines(inputs.lines(spark, data_dir), strict)
        .withColumn("defect", validity.validation_error("lonlat"))
        .withColumn("line_class", line_class())
        .selectExpr("line_id", "file_name", "line_class", "defect", rejected_line_sql)
    )
    rejects = classified.filter("line_class != 'valid'").hint("rebalance")
    rejects.write.parquet(
        output or new_scratch_path(spark, "quarantine"), mode="overwrite"
    )
    return classified.groupBy("file_name").agg(
        expr("count(*) AS n_lines"),
        *count_by_value(
            "line_class", "blank", "unparsable", "not_feature", "invalid", "valid"
        ),
    )


def invalid_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid footprint and building way with its first validation error."""
    elements = inputs.elements(spark, data_dir)
    ways = get_distinct_ways(
        repartition_if_needed(filter_tagged_buildings(elements), "id")
    )
    ways = assemble_geometries(ways, get_node_positions(elements)).withColumn(
        "source", lit(MAPPED)
    )
    reason_sql = """CASE WHEN n_missing > 0 THEN 'missing_node' WHEN n_points = 0 THEN 'empty'
        ELSE defect END"""
    return (
        inputs.load_detected_outlines(spark, data_dir)
        .unionByName(ways, allowMissingColumns=True)
        .withColumn("defect", validity.validation_error("lonlat"))
        .selectExpr("source", "id", f"{reason_sql} AS reason")
        .filter("reason IS NOT NULL")
    )


def normalize_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each feature into one row per vertex, indexed in canonical order."""
    return (
        inputs.features(spark, data_dir)
        .selectExpr("source", "id", "posexplode(geom.parts) AS (poly_no, polygon)")
        .selectExpr("* EXCEPT (polygon)", "posexplode(polygon) AS (ring_no, ring)")
        .selectExpr("* EXCEPT (ring)", "posexplode(ring) AS (point_no, position)")
        .selectExpr("* EXCEPT (position)", "position.*")
    )


def building_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area, perimeter and centroid of each feature."""
    features = inputs.features(spark, data_dir).withColumn(
        "perimeter", geometry.length("geom")
    )
    return features.select("source", "id", "geom.gtype", "area", "perimeter", "x", "y")


def stable_footprint_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each footprint an id that is stable across runs and a rank among its duplicates."""
    with_ids = assign_stable_ids(
        stage_features(inputs.load_detected_outlines(spark, data_dir))
    )
    return with_ids.withColumnsRenamed({"id": "line_id", "first_id": "first_line_id"})


def assemble_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each way with its missing node count and, if complete, its length and bounding box."""
    elements = inputs.elements(spark, data_dir)
    ways = get_distinct_ways(
        repartition_if_needed(elements.filter("type = 'way'"), "id")
    )
    return (
        assemble_geometries(ways, get_node_positions(elements))
        .withColumn(
            "geom", when(grid.is_projectable("lonlat"), grid.to_metres("lonlat"))
        )
        .withColumns(
            {"length": geometry.length("geom"), **geometry.bounding_box("geom")}
        )
        .selectExpr(
            "id AS way_id",
            "lonlat.gtype",
            "n_points",
            "n_missing",
            "length",
            *BBOX_COLUMNS,
        )
    )


def mapped_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid building ways with their cleaned type and name."""
    return (
        inputs.load_mapped_outlines(spark, data_dir)
        .withColumn("defect", validity.validation_error("lonlat"))
        .filter("lonlat IS NOT NULL AND defect IS NULL")
        .withColumn("n_points", geometry.point_count("lonlat"))
        .selectExpr("id AS way_id", "building_type", "name", "lonlat.gtype", "n_points")
    )


def assemble_relation_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building relation with its status and, if valid, its ring counts and area."""
    status_sql = """CASE WHEN NOT is_complete THEN 'incomplete' WHEN lonlat IS NULL THEN 'open'
        WHEN defect IS NOT NULL THEN 'invalid' ELSE 'ok' END"""
    return validate_outlines(
        assemble_relation_outlines(inputs.elements(spark, data_dir))
    ).selectExpr(
        "id AS relation_id",
        f"{status_sql} AS status",
        "n_ways",
        "array_size(prepared.parts) AS n_shells",
        "array_size(flatten(prepared.parts)) - array_size(prepared.parts) AS n_holes",
        "prepared.area",
    )
