"""Convert between GeoJSON text and geometry columns."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, expr, lit, to_json

# Coordinate nesting depth for each geometry type, with the most common type first.
_COORDINATE_DEPTHS = {"Polygon": 3, "MultiPolygon": 4, "LineString": 2, "Point": 1}
_PARTS_DEPTH = 4

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_SENTINEL_TYPE = "end of line"
_SENTINEL_JSON = f'{{"type":"{_SENTINEL_TYPE}"}}'


def _parse_with_sentinel(text: str, value_type: str) -> str:
    """Build SQL that parses ``text`` followed by a sentinel as a JSON array.

    Spark's parser ignores trailing content after the first value. The array has two elements, with
    the sentinel second, only if the text is exactly one value.
    """
    return f"from_json('[' || {text} || ',{_SENTINEL_JSON}]', 'array<{value_type}>', {_STRICT_JSON_OPTIONS})"


def is_json(text: str) -> Column:
    """Return whether the text is exactly one JSON value."""
    return expr(
        f"slice({_parse_with_sentinel(text, 'string')}, 2, 2) <=> array('{_SENTINEL_JSON}')"
    )


def parse_feature_geometry(text: str) -> Column:
    """Parse a Feature's geometry, returning null unless the text is exactly one Feature.

    The coordinates must be empty or contain positions at the nesting depth required by the type.
    """
    return coalesce(
        *(_parse_geometry_of_type(text, gtype) for gtype in _COORDINATE_DEPTHS)
    )


def _parse_geometry_of_type(text: str, gtype: str) -> Column:
    """Parse a Feature's geometry if its type is ``gtype``, otherwise return null.

    Each type needs its own schema, so the text is only parsed if it contains the type name or
    Unicode escapes that could encode it.
    """
    depth = _COORDINATE_DEPTHS[gtype]
    padding = _PARTS_DEPTH - _COORDINATE_DEPTHS[gtype]
    coords_type = "array<" * depth + "double" + ">" * depth
    feature_schema = f"struct<type: string, geometry: struct<type: string, coordinates: {coords_type}>>"
    coords = "pair[0].geometry.coordinates"
    nested_coords = (
        f"IF(size({coords}) = 0, array(), {'array(' * padding}{coords}{')' * padding})"
    )
    geometry = f"""CASE
        WHEN pair.type = array('Feature', '{_SENTINEL_TYPE}') AND pair[0].geometry.type = '{gtype}'
            AND forall(flatten(flatten({nested_coords})),
                p -> size(p) >= 2 AND forall(p, number -> number IS NOT NULL))
        THEN named_struct('gtype', '{gtype}', 'parts', transform({nested_coords}, rings ->
            transform(rings, ring -> transform(ring, p -> named_struct('x', p[0], 'y', p[1])))))
        END"""
    # Bind the parsed array to a lambda variable to avoid reparsing it for every reference.
    return expr(
        rf"""CASE WHEN contains({text}, '"{gtype}"') OR contains({text}, r'\u00')
        THEN transform(array({_parse_with_sentinel(text, feature_schema)}), pair -> {geometry})[0] END"""
    )


def _coordinate_arrays_sql(geom: str) -> str:
    return f"""transform({geom}.parts,
        rings -> transform(rings, ring -> transform(ring, p -> array(p.x, p.y))))"""


def to_member_coordinates_json(geom: str) -> Column:
    """Serialize polygon, line or point coordinates as elements of a multi-geometry's JSON array."""
    coords = _coordinate_arrays_sql(geom)
    json_array = f"""CASE {geom}.gtype WHEN 'Point' THEN to_json({coords}[0][0])
        WHEN 'LineString' THEN to_json({coords}[0]) ELSE to_json({coords}) END"""
    return expr(
        f"transform(array({json_array}), text -> substring(text, 2, length(text) - 2))[0]"
    )


def to_geojson_geometry(geom: str) -> Column:
    """Serialize a geometry to GeoJSON with enough precision for a lossless round trip."""
    coords = _coordinate_arrays_sql(geom)
    when_clauses = " ".join(
        f"""WHEN '{gtype}' THEN to_json(named_struct(
            'type', '{gtype}', 'coordinates', {coords}{"[0]" * (_PARTS_DEPTH - depth)}))"""
        for gtype, depth in _COORDINATE_DEPTHS.items()
    )
    return expr(f"CASE {geom}.gtype {when_clauses} END")


def to_geojson_feature(geom: str, properties: Column) -> Column:
    """Serialize a geometry and a ``properties`` struct to a single-line GeoJSON Feature."""
    return concat(
        lit('{"type":"Feature","geometry":'),
        to_geojson_geometry(geom),
        lit(',"properties":'),
        to_json(properties),
        lit("}"),
    )
