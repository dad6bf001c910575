"""Assemble buildings from multipolygon relations, whose rings may be split across several ways."""

from collections import defaultdict

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, udf, when

from roofmatch.functions import geometry
from roofmatch.functions.geometry import RING_TYPE
from roofmatch.sources.ways import (
    assemble_geometries,
    get_distinct_ways,
    get_node_positions,
    filter_tagged_buildings,
)
from roofmatch.storage.scratch import stage

# Point-in-polygon test by ray casting: ``p`` is inside or on ``shell`` if an edge passes through
# it or an odd number of edges pass above it.
_CROSS_PRODUCT_SQL = (
    "((q.x - shell[i].x) * (p.y - q.y) - (q.y - shell[i].y) * (p.x - q.x))"
)
_IS_IN_SHELL_SQL = f"""aggregate(transform(slice(shell, 2, size(shell)), (q, i) -> IF(
        {_CROSS_PRODUCT_SQL} = 0 AND (q.x - p.x) * (shell[i].x - p.x) + (q.y - p.y) * (shell[i].y - p.y) <= 0,
        NULL, (q.x <= p.x) != (shell[i].x <= p.x) AND {_CROSS_PRODUCT_SQL} * (q.x - shell[i].x) < 0)),
    false, (is_odd, is_above) -> is_odd != is_above) IS NOT FALSE"""


def assemble_relation_outlines(elements: DataFrame) -> DataFrame:
    """Return ``id, n_ways, is_complete`` and the MultiPolygon ``lonlat`` for each building relation.

    A relation is complete if it has a shell and all its member ways have a geometry. ``lonlat`` is
    null unless the relation is complete and its ways form closed rings.
    """
    members = stage(_join_member_geometries(elements))
    rings_template = "flatten(collect_list(rings) FILTER (WHERE {}))"
    has_rings = expr("is_complete AND is_joined")
    relations = (
        members.withColumn("is_way", expr("is_hole IS NOT NULL"))
        .withColumn("rings", expr("IF(head = tail, lonlat.parts[0], array())"))
        .unionByName(_assemble_open_ways(members), allowMissingColumns=True)
        .groupBy("relation_id")
        .agg(
            expr("int(count_if(is_way)) AS n_ways"),
            expr(
                "count(lonlat) = count_if(is_way) AND count_if(NOT is_hole) > 0 AS is_complete"
            ),
            expr("bool_and(rings IS NOT NULL) AS is_joined"),
            expr(f"sort_array({rings_template.format('NOT is_hole')}) AS shells"),
            expr(f"sort_array({rings_template.format('is_hole')}) AS holes"),
        )
        .withColumn("owners", when(has_rings, expr(_hole_shell_indices_sql())))
    )
    polygons_sql = "transform(shells, (s, i) -> array(s) || filter(holes, (h, j) -> owners[j] = i))"
    lonlat = when(
        has_rings, geometry.geometry_from_parts("'MultiPolygon'", polygons_sql)
    )
    outlines = relations.withColumn("lonlat", lonlat)
    return outlines.selectExpr("relation_id AS id", "n_ways", "is_complete", "lonlat")


def _join_member_geometries(elements: DataFrame) -> DataFrame:
    """Return one row per building relation and member way, or a null member if it has no ways."""
    relations = filter_tagged_buildings(elements, "relation").filter(
        "tags['type'] = 'multipolygon'"
    )
    member_refs = relations.selectExpr(
        "id AS relation_id",
        "posexplode_outer(filter(members, member -> member.type = 'way')) AS (place, member)",
    )
    is_hole_sql = (
        "min_by(IF(member IS NULL, NULL, member.role <=> 'inner'), place) AS is_hole"
    )
    members = member_refs.groupBy("relation_id", expr("member.ref AS id")).agg(
        expr(is_hole_sql)
    )
    member_elements = elements.join(
        member_refs.selectExpr("member.ref AS id"), "id", "left_semi"
    )
    ways = get_distinct_ways(
        member_elements,
        "get(nds.ref, 0) AS head",
        "get(nds.ref, size(nds) - 1) AS tail",
    )
    return members.join(
        assemble_geometries(ways, get_node_positions(elements), how="inner"),
        "id",
        "left",
    )


def _assemble_open_ways(members: DataFrame) -> DataFrame:
    """Stitch open ways into ``relation_id, is_hole, rings`` rows. Only these ways need a Python UDF."""
    segments = expr(
        "collect_list(struct(id, head, tail, lonlat.parts[0][0] AS points))"
    )
    stitch_rings_udf = udf(_stitch_rings, f"array<{RING_TYPE}>", useArrow=True)
    open_ways = members.filter("lonlat IS NOT NULL AND head != tail")
    return open_ways.groupBy("relation_id", "is_hole").agg(
        stitch_rings_udf(segments).alias("rings")
    )


def _stitch_rings(ways: list[Row]) -> list[list[Row]] | None:
    """Stitch open ways into rings. Return None unless exactly two ways share each endpoint."""
    rings = []
    remaining_ways = {way.id: way for way in sorted(ways)}
    ids_by_endpoint = defaultdict(list)
    for way in remaining_ways.values():
        ids_by_endpoint[way.head].append(way.id)
        ids_by_endpoint[way.tail].append(way.id)
    if any(len(ids) != 2 for ids in ids_by_endpoint.values()):
        return None
    while remaining_ways:
        _, first_way = remaining_ways.popitem()
        ring, endpoint = list(first_way.points), first_way.tail
        while endpoint != first_way.head:
            way = remaining_ways.pop(
                next(
                    way_id
                    for way_id in ids_by_endpoint[endpoint]
                    if way_id in remaining_ways
                )
            )
            ring.extend(way.points[1:] if way.head == endpoint else way.points[-2::-1])
            endpoint = way.tail if way.head == endpoint else way.head
        rings.append(ring)
    return rings


def _hole_shell_indices_sql() -> str:
    """Build SQL for the index of the narrowest shell containing each hole, or 0 if none does."""
    width_sql = "array_max(shell.x) - array_min(shell.x)"
    containing_shells_sql = f"""transform(shells, (shell, n) ->
        IF(forall(hole, p -> {_IS_IN_SHELL_SQL}), struct({width_sql} AS width, n), NULL))"""
    return f"transform(holes, hole -> IF(size(shells) = 1, 0, coalesce(array_min({containing_shells_sql}).n, 0)))"
