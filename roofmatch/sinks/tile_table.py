"""Store the tile pyramid as a Parquet table of tile features, partitioned by zoom level."""

from pyspark.sql import DataFrame, SparkSession

from roofmatch.functions.geometry import GEOMETRY_TYPE
from roofmatch.operators.pyramid import build_pyramid

_SCHEMA = f"""zoom int, tile_col int, tile_row int, feature string, has_osm boolean, weight bigint,
    x double, y double, geom {GEOMETRY_TYPE}"""


def write_tile_table(rows: DataFrame, path: str) -> None:
    """Build the tile pyramid from per-cell rows and overwrite the table with it."""
    build_pyramid(rows).write.parquet(path, mode="overwrite", partitionBy="zoom")


def read_tile_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the tile features for all zoom levels. Filtering on ``zoom`` prunes partitions."""
    return (
        spark.read.schema(_SCHEMA).parquet(path).selectExpr("zoom", "* EXCEPT (zoom)")
    )
