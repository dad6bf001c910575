"""Conflation queries: a merged building layer, import candidates and mapping tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roofmatch.functions import geometry, grid
from roofmatch.operators.blocks import find_blocks
from roofmatch.operators.copies import with_duplicate_counts
from roofmatch.operators.density import find_density_clusters
from roofmatch.operators.matching import match_one_to_one
from roofmatch.operators.pyramid import build_quadtree_leaves
from roofmatch.operators.screening import (
    OBSTACLE_FLAGS,
    stage_obstacles,
    with_obstacle_flags,
)
from roofmatch.plans import inputs
from roofmatch.session import run_together
from roofmatch.sinks.flat import as_output_rows, read_orc, write_geojson
from roofmatch.sources import BOTH
from roofmatch.storage.scratch import new_scratch_path, stage


def conflated_buildings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return one ORC layer of mapped buildings and deduplicated unmapped footprints."""
    comparison = inputs.comparison(spark, data_dir)
    output = output or new_scratch_path(spark, "layer")
    source = expr(f"IF(label = '{BOTH}', label, source)")
    buildings = comparison.labelled_buildings().withColumn("source", source)
    additions = with_duplicate_counts(comparison.unmapped()).filter("id = first_id")
    layer = buildings.unionByName(additions, allowMissingColumns=True)
    as_output_rows(layer, "id", "area", "x", "y").write.orc(output, mode="overwrite")
    stored = read_orc(spark, output, "id bigint", "area double", "x double", "y double")
    return stored.select(
        "source", "id", "name", "building_type", "geom.gtype", "area", "x", "y"
    )


def import_candidates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return unmapped footprints with a flag for each condition that blocks their import.

    Rows marked ``ready`` are written to ``output`` as newline-delimited GeoJSON in degrees,
    with the winding order required by the GeoJSON specification.
    """

    def load_candidates() -> DataFrame:
        unmapped = inputs.comparison(spark, data_dir).unmapped()
        return stage(with_duplicate_counts(unmapped.filter(geometry.is_areal("geom"))))

    def load_obstacles() -> DataFrame:
        return stage_obstacles(inputs.elements(spark, data_dir))

    flags = ["is_copy", *OBSTACLE_FLAGS]
    flagged = stage(
        with_obstacle_flags(*run_together(spark, [load_candidates, load_obstacles]))
        .selectExpr("*", "id != first_id AS is_copy")
        .selectExpr("*", f"NOT ({' OR '.join(flags)}) AS ready")
    )
    importable = (
        flagged.filter("ready")
        .withColumn("lonlat", grid.to_degrees("geom"))
        .withColumn("lonlat", geometry.map_rings("lonlat", "reverse(ring)"))
    )
    write_geojson(importable, output or new_scratch_path(spark, "import"), "lonlat")
    return flagged.selectExpr("id AS line_id", *flags, "ready")


def one_to_one_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-to-one mapping of footprint to building ids, taking the best overlaps first."""
    return match_one_to_one(inputs.comparison(spark, data_dir)).select(
        "line_id", "way_id", "iou", "rule"
    )


def dissolve_building_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve touching mapped buildings into blocks and count the matches per block.

    This reflects how row houses appear in imagery, as a single structure.
    """
    comparison = inputs.comparison(spark, data_dir)
    polygons = comparison.buildings.filter("geom.gtype = 'Polygon'")
    (members, areas), intersections = run_together(
        spark, [lambda: find_blocks(polygons), comparison.contacts]
    )
    building_counts = (
        comparison.labelled_buildings()
        .join(members, "shape_id")
        .groupBy("block")
        .agg(
            expr("min(id) AS block_id"),
            expr("count(*) AS n_buildings"),
            expr(f"count_if(label = '{BOTH}') AS n_both"),
        )
    )
    footprint_counts = (
        intersections.join(members.toDF("building_shape", "block"), "building_shape")
        .select("block", "line_id", "n_footprints")
        .distinct()
        .groupBy("block")
        .agg(expr("sum(n_footprints) AS n_footprints"))
    )
    blocks = (
        building_counts.join(areas, "block")
        .join(footprint_counts, "block", "left")
        .fillna(0)
    )
    return blocks.select("block_id", "n_buildings", "area", "n_both", "n_footprints")


def split_dense_tiles(
    spark: SparkSession, data_dir: str, capacity: int = 100, max_zoom: int = 20
) -> DataFrame:
    """Partition unmapped footprints into mapping tasks: quadtree tiles of at most ``capacity``."""
    unmapped = inputs.comparison(spark, data_dir).unmapped()
    tasks = build_quadtree_leaves(unmapped, capacity, max_zoom)
    return tasks.withColumnRenamed("n_features", "n_buildings")


def unmapped_settlements(
    spark: SparkSession, data_dir: str, radius: float = 100.0, min_buildings: int = 5
) -> DataFrame:
    """Find settlements missing from the map by density-based clustering of unmapped footprints."""
    points = stage(inputs.comparison(spark, data_dir).unmapped().select("id", "x", "y"))
    return find_density_clusters(points, radius, min_buildings).toDF(
        "line_id", "role", "settlement_id", "n_buildings"
    )
