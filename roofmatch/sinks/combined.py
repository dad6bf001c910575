"""Combine features with equal attributes into multi-geometries, one line-delimited GeoJSON file per cell.

A group can span a whole dense neighborhood, so it is never collected into a single row. Each member
is serialized in its own partition and streamed to the file between its Feature's prefix and suffix.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, struct

from roofmatch.functions import geojson, geometry
from roofmatch.functions.grid import CELL_COLUMNS
from roofmatch.operators.skew import skew_join
from roofmatch.sinks.binary_files import write_files
from roofmatch.storage.files import Location
from roofmatch.storage.scratch import stage

_GROUP_COLUMNS = [*CELL_COLUMNS, "source", "name", "building_type", "kind"]
_GEOMETRY_KIND_SQL = "CASE geom.gtype WHEN 'Point' THEN 'point' WHEN 'LineString' THEN 'line' ELSE 'area' END"
_FEATURE_PREFIX_SQL = """'{"type":"Feature","properties":'
    || to_json(struct(source, name, building_type AS buildingType))
    || ',"geometry":{"type":"'
    || map('point', 'MultiPoint', 'line', 'MultiLineString', 'area', 'MultiPolygon')[kind]
    || '","coordinates":['"""
_FEATURE_SUFFIX_SQL = r"']}}\n'"


def write_combined(df: DataFrame, output_dir: str) -> DataFrame:
    """Combine per-cell rows and write them as ``column/row.geojson`` files to a new or empty directory.

    Returns each Feature's cell, attributes and ``kind``, with ``n_features, n_members, n_points``.
    """
    if Location(df.sparkSession, output_dir).children():
        raise FileExistsError(f"{output_dir} is not empty")
    members = stage(
        df.selectExpr(
            *_GROUP_COLUMNS[:-1], f"{_GEOMETRY_KIND_SQL} AS kind", "id", "geom"
        )
    )
    groups = members.groupBy(*_GROUP_COLUMNS).agg(
        expr("min(id) AS first_id"),
        expr("max(id) AS last_id"),
        expr("count(*) AS n_features"),
        expr("sum(size(geom.parts)) AS n_members"),
        F.sum(geometry.point_count("geom")).alias("n_points"),
    )
    groups = stage(groups)
    text = concat(
        expr(f"IF(id = first_id, {_FEATURE_PREFIX_SQL}, ',')"),
        geojson.to_member_coordinates_json("geom"),
        expr(f"IF(id = last_id, {_FEATURE_SUFFIX_SQL}, '')"),
    )
    fragments = skew_join(members, groups, _GROUP_COLUMNS).select(
        expr("concat(cell_col, '/', cell_row, '.geojson') AS path"),
        struct(*_GROUP_COLUMNS, "id").alias("position"),
        text.cast("binary").alias("bytes"),
    )
    write_files(fragments, output_dir)
    return groups.drop("first_id", "last_id")
