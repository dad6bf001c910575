"""Queries that partition inputs and results by region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roofmatch.jobs.regions import diff_regions, read_region_output, write_extracts
from roofmatch.operators.comparison import count_by_source
from roofmatch.operators.pyramid import compute_tile_totals
from roofmatch.operators.regions import (
    join_tile_windows,
    in_bbox_sql,
    compute_tile_windows,
)
from roofmatch.plans import inputs
from roofmatch.sinks.tile_table import read_tile_table, write_tile_table
from roofmatch.storage.scratch import new_scratch_path

# DuckDB reference query that the tests use to cross-check ``cut_region_extracts``.
EXTRACT_SIZES_SQL = """
WITH nodes AS (SELECT DISTINCT id, lon, lat FROM map_elements WHERE type = 'node'),
uses AS (SELECT id, unnest(nds).ref AS ref FROM map_elements WHERE type = 'way'),
listings AS (SELECT id, unnest(members) AS member FROM map_elements WHERE type = 'relation'),
inside AS (
    SELECT region_id, id FROM nodes JOIN source_regions
    ON lon::DOUBLE BETWEEN west AND east AND lat::DOUBLE BETWEEN south AND north),
ways AS (SELECT DISTINCT region_id, uses.id FROM uses JOIN inside ON ref = inside.id),
outside AS (
    SELECT region_id, ref AS id FROM ways JOIN uses USING (id) WHERE ref IN (SELECT id FROM nodes)
    EXCEPT SELECT * FROM inside),
core AS (
    SELECT region_id, id, 'node' AS type, false AS is_outside FROM inside
    UNION ALL SELECT region_id, id, 'node', true FROM outside
    UNION ALL SELECT region_id, id, 'way', false FROM ways),
extracts AS (
    SELECT * FROM core
    UNION SELECT region_id, listings.id, 'relation', false
    FROM listings JOIN core ON member.type = core.type AND member.ref = core.id)
SELECT region_id, count(*) FILTER (type = 'node') AS n_nodes,
    count(*) FILTER (type = 'way') AS n_ways, count(*) FILTER (type = 'relation') AS n_relations,
    count(*) FILTER (is_outside) AS n_outside_nodes
FROM source_regions LEFT JOIN extracts USING (region_id) GROUP BY region_id
"""


def cut_region_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a self-contained ORC map extract for each region and return its element counts."""
    regions = inputs.regions(spark, data_dir)
    output = output or new_scratch_path(spark, "extracts")
    is_outside_sql = (
        f"type = 'node' AND NOT {in_bbox_sql('double(lon)', 'double(lat)')}"
    )
    counts = (
        write_extracts(inputs.elements(spark, data_dir), regions, output)
        .join(regions, "region_id")
        .groupBy("region_id")
        .agg(
            expr("count_if(type = 'node') AS n_nodes"),
            expr("count_if(type = 'way') AS n_ways"),
            expr("count_if(type = 'relation') AS n_relations"),
            expr(f"count_if({is_outside_sql}) AS n_outside_nodes"),
        )
    )
    return regions.select("region_id").join(counts, "region_id", "left").fillna(0)


def diff_by_region(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each region with its map extract, write one directory per region and count labels."""
    regions = inputs.regions(spark, data_dir)
    output = output or new_scratch_path(spark, "regions")
    lines = inputs.lines(spark, data_dir).drop("file_name")
    diff_regions(lines, inputs.elements(spark, data_dir), regions, output)
    counts = count_by_source(read_region_output(spark, output), ["region_id"])
    return (
        regions.select("region_id", "region_name")
        .join(counts, "region_id", "left")
        .fillna(0)
    )


def region_tile_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tile pyramid and aggregate the tiles in each region's window per zoom level."""
    output = output or new_scratch_path(spark, "tiles")
    write_tile_table(inputs.comparison(spark, data_dir).rows(), output)
    windows = compute_tile_windows(inputs.regions(spark, data_dir))
    key_columns = ["region_id", "zoom"]
    counts = (
        join_tile_windows(compute_tile_totals(read_tile_table(spark, output)), windows)
        .groupBy(*key_columns)
        .agg(
            expr("count(*) AS n_tiles"),
            expr("sum(n_features) AS n_features"),
            expr("sum(matched_weight) AS weight"),
        )
    )
    return windows.select(*key_columns).join(counts, key_columns, "left").fillna(0)
