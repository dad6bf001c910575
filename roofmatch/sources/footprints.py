"""Parse detected footprints from GeoJSON text with one Feature per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, when

from roofmatch.functions import geojson
from roofmatch.sources import DETECTED

# Strip one trailing comma so that a FeatureCollection with one Feature per line can be parsed.
_JSON_TEXT_SQL = "IF(endswith(line, ','), left(line, length(line) - 1), line)"


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add a ``lonlat`` column with the geometry of the Feature in each ``line``, or null.

    If ``strict`` is set, valid JSON that is not a Feature fails the job.
    """
    lonlat = geojson.parse_feature_geometry("text")
    if strict:
        error_expr = expr("raise_error('not a GeoJSON feature: ' || line)")
        lonlat = coalesce(lonlat, when(geojson.is_json("text"), error_expr))
    return (
        lines.withColumn("text", expr(_JSON_TEXT_SQL))
        .withColumn("lonlat", lonlat)
        .drop("text")
    )


def line_class() -> Column:
    """Return the parse status of each ``line``, using its ``lonlat`` and ``defect`` columns."""
    return (
        when(expr("lonlat IS NOT NULL"), expr("IF(defect IS NULL, 'valid', 'invalid')"))
        .when(expr(r"btrim(line, ' \t') = ''"), "blank")
        .when(geojson.is_json(_JSON_TEXT_SQL), "not_feature")
        .otherwise("unparsable")
    )


def as_outlines(parsed_lines: DataFrame) -> DataFrame:
    """Convert parsed lines to outlines, renaming ``line_id`` to ``id`` and keeping extra columns."""
    return parsed_lines.selectExpr(
        f"'{DETECTED}' AS source",
        "line_id AS id",
        "'' AS name",
        "'' AS building_type",
        "* EXCEPT (line_id, line)",
    )


def parse_footprint_outlines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each line into an outline, discarding the Feature's properties."""
    return as_outlines(parse_lines(lines, strict))
