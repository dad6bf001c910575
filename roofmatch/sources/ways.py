"""Assemble mapped buildings from the ways and nodes of an OSM extract."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from roofmatch.functions import geometry, tags
from roofmatch.sources import MAPPED
from roofmatch.sources.tables import repartition_if_needed
from roofmatch.storage.key_ranges import KeyRanges
from roofmatch.storage.scratch import stage

EXTRACT_COLUMNS = ["id", "type", "tags", "lat", "lon", "nds"]

_WAY_TYPE_SQL = (
    "IF(size(refs) >= 4 AND refs[0] = element_at(refs, -1), 'Polygon', 'LineString')"
)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an ORC map extract. Raise ``ValueError`` if any of ``EXTRACT_COLUMNS`` is missing."""
    elements = spark.read.orc(path)
    missing_columns = [name for name in EXTRACT_COLUMNS if name not in elements.columns]
    if missing_columns:
        raise ValueError(
            f"map extract {path} lacks the columns {', '.join(missing_columns)}"
        )
    return elements


def get_node_positions(elements: DataFrame, *columns: str) -> DataFrame:
    """Return ``ref``, ``x, y`` in degrees and any extra ``columns`` for node rows with coordinates."""
    return _get_decimal_positions(elements, *columns).withColumns(
        {axis: expr(f"double({axis})") for axis in "xy"}
    )


def _get_decimal_positions(elements: DataFrame, *columns: str) -> DataFrame:
    """Return node positions as the extract's decimals, which shuffle half as many bytes as doubles."""
    nodes = elements.filter("type = 'node' AND lon IS NOT NULL AND lat IS NOT NULL")
    return nodes.selectExpr("id AS ref", "lon AS x", "lat AS y", *columns)


def filter_tagged_buildings(
    elements: DataFrame, element_type: str = "way"
) -> DataFrame:
    """Return the elements of the given type that are tagged as buildings."""
    return elements.filter(f"type = '{element_type}'").filter(tags.has_building_tag())


def build_node_way_index(elements: DataFrame) -> DataFrame:
    """Build a node-to-way index with a ``ref, id`` row for each node of each building way."""
    return filter_tagged_buildings(elements).selectExpr(
        "explode(array_distinct(nds.ref)) AS ref", "id"
    )


def get_distinct_ways(elements: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated ways with ``id``, node ``refs``, ``n_points, gtype`` and extra ``columns``."""
    return _with_geometry_type(_select_way_rows(elements, *columns).distinct())


def get_building_ways(elements: DataFrame, *columns: str) -> DataFrame:
    """Return building ways as in ``get_distinct_ways``, adding their cleaned name and type."""
    return _with_geometry_type(_select_building_rows(elements, *columns).distinct())


def _select_way_rows(elements: DataFrame, *columns: str) -> DataFrame:
    return elements.filter("type = 'way'").selectExpr("id", "nds.ref AS refs", *columns)


def _select_building_rows(elements: DataFrame, *columns: str) -> DataFrame:
    attributes = {
        "name": tags.clean_tag("name"),
        "building_type": tags.clean_tag("building"),
    }
    return _select_way_rows(
        filter_tagged_buildings(elements).withColumns(attributes), *attributes, *columns
    )


def _with_geometry_type(ways: DataFrame) -> DataFrame:
    return ways.selectExpr(
        "*", "greatest(size(refs), 0) AS n_points", f"{_WAY_TYPE_SQL} AS gtype"
    )


def assemble_geometries(
    ways: DataFrame,
    nodes: DataFrame,
    *extra_aggs: Column,
    how: str = "left",
    is_large: bool = False,
) -> DataFrame:
    """Replace each way's ``refs`` and ``gtype`` with ``n_missing`` and its geometry ``lonlat``.

    The geometry is null if a way has no nodes or any is missing from ``nodes``; with ``how='inner'``
    such a way may be dropped. ``extra_aggs`` are additional aggregates over a ``way`` and its nodes.

    The aggregation deduplicates nodes after the join. This saves a shuffle of the largest table and
    leaves a plain join in which Spark can split a skewed node key. On large extracts (``is_large``),
    the join spreads a way's nodes across tasks, so rows are repartitioned before aggregating: raw
    rows are smaller to shuffle than single-node partial aggregates.
    """
    attributes_sql = ", ".join(
        name for name in ways.columns if name not in ("id", "refs")
    )
    node_refs = ways.selectExpr("*", "posexplode_outer(refs) AS (place, ref)")
    # Keep a way's attributes only on its first node row to reduce shuffle size.
    way_sql = f"IF(place > 0, NULL, struct({attributes_sql})) AS way"
    vertices = expr(
        "sort_array(collect_set(IF(x IS NULL, NULL, struct(place, x, y)))) AS stops"
    )
    way_nodes = node_refs.selectExpr("id", "place", "ref", way_sql).join(
        nodes, "ref", how
    )
    way_nodes = way_nodes.repartition("id") if is_large else way_nodes
    aggregated_ways = (
        way_nodes.groupBy("id")
        .agg(expr("first(way) IGNORE NULLS AS way"), vertices, *extra_aggs)
        .selectExpr("* EXCEPT (way)", "way.*")
    )
    is_complete = expr("n_points > 0 AND size(stops) = n_points")
    columns = {
        "n_missing": expr("n_points - size(stops)"),
        "lonlat": when(is_complete, geometry.geometry_from_vertices("gtype", "stops")),
    }
    return aggregated_ways.withColumns(columns).drop("stops", "gtype")


def as_outlines(assembled_ways: DataFrame) -> DataFrame:
    """Convert assembled building ways to outlines."""
    return assembled_ways.selectExpr(
        f"'{MAPPED}' AS source", "* EXCEPT (n_points, n_missing)"
    )


def assemble_building_outlines(elements: DataFrame) -> DataFrame:
    """Assemble outlines for building ways. Nodes and relations are not treated as buildings.

    Assembly deduplicates both ways and nodes, so no separate deduplication shuffle is needed.
    """
    buildings = filter_tagged_buildings(elements)
    partitioned = repartition_if_needed(buildings, "id")
    ways = _with_geometry_type(_select_building_rows(partitioned))
    return as_outlines(
        assemble_geometries(
            ways, _get_decimal_positions(elements), is_large=partitioned is buildings
        )
    )


def assemble_outlines_by_id(elements: DataFrame, way_ids: KeyRanges) -> DataFrame:
    """Assemble building outlines for the given ways, shuffling only the nodes they reference."""
    return fetch_outlines(lambda ids: ids.pick(elements), way_ids)


def fetch_outlines(
    fetch_elements: Callable[[KeyRanges], DataFrame], way_ids: KeyRanges
) -> DataFrame:
    """Assemble building outlines for the given ways, using ``fetch_elements`` for lookups by ID."""
    ways = stage(get_building_ways(fetch_elements(way_ids)))
    node_ids = KeyRanges.of(
        ways.selectExpr("explode(array_distinct(refs)) AS id"), "id"
    )
    return as_outlines(
        assemble_geometries(ways, _get_decimal_positions(fetch_elements(node_ids)))
    )
