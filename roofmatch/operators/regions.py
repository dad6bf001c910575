"""Assign map elements and pyramid tiles to regions by bounding box."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roofmatch.functions import geometry, grid
from roofmatch.functions.grid import CELL_ZOOM, MAX_LATITUDE
from roofmatch.operators.edits import ELEMENT_KEY
from roofmatch.operators.pyramid import MIN_ZOOM
from roofmatch.sources.ways import get_distinct_ways
from roofmatch.storage.scratch import stage, stage_keys

# Size in degrees of the grid squares used as the join key between positions and bounding boxes.
_SQUARE_DEGREES = 5


def in_bbox_sql(lon: str, lat: str) -> str:
    """Return SQL testing whether a position is within ``west, south, east, north``, inclusive."""
    return f"coalesce({lon} BETWEEN west AND east AND {lat} BETWEEN south AND north, false)"


def _grid_index_sql(degrees: str) -> str:
    return f"floor(least(greatest({degrees}, -180D), 180D) / {_SQUARE_DEGREES})"


def _square_key_sql(lon_index: str, lat_index: str) -> str:
    return f"{lon_index} * 1000 + {lat_index}"


def _position_square_key_sql(lon: str, lat: str) -> str:
    return _square_key_sql(_grid_index_sql(lon), _grid_index_sql(lat))


def _index_regions_by_square(regions: DataFrame) -> DataFrame:
    bboxes = (
        regions.select("region_id", "west", "south", "east", "north")
        .selectExpr(
            "*",
            f"explode(sequence({_grid_index_sql('west')}, {_grid_index_sql('east')})) AS i",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_grid_index_sql('south')}, {_grid_index_sql('north')})) AS j",
        )
    )
    return stage_keys(
        bboxes.selectExpr("* EXCEPT (i, j)", f"{_square_key_sql('i', 'j')} AS square")
    )


def assign_regions(outlines: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each outline once per ``region_id`` whose bounding box contains one of its vertices."""
    vertices = "flatten(flatten(lonlat.parts))"
    to_square_key = f"p -> {_position_square_key_sql('p.x', 'p.y')}"
    vertices_in_bbox = f"filter({vertices}, p -> {in_bbox_sql('p.x', 'p.y')})"
    square_keys = f"array_distinct(transform({vertices}, {to_square_key}))"
    return (
        outlines.selectExpr("*", f"explode({square_keys}) AS square")
        .join(_index_regions_by_square(regions), "square")
        .filter(f"square = array_min(transform({vertices_in_bbox}, {to_square_key}))")
        .select(*outlines.columns, "region_id")
    )


def build_region_extracts(elements: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each element once per ``region_id`` whose extract includes it.

    An extract contains the nodes in the bounding box, the ways that reference them, the remaining
    nodes of those ways, and the relations with any of these as a member. Its ways therefore assemble
    to the same geometries as in the full map.
    """
    nodes, ways, relations = (
        elements.filter(f"type = '{element_type}'")
        for element_type in ("node", "way", "relation")
    )
    columns = [*elements.columns, "region_id"]
    position = ("double(lon)", "double(lat)")
    inside_nodes = (
        nodes.selectExpr("*", f"{_position_square_key_sql(*position)} AS square")
        .join(_index_regions_by_square(regions), "square")
        .filter(in_bbox_sql(*position))
        .select(*columns)
    )
    way_regions = (
        get_distinct_ways(elements)
        .selectExpr("id", "explode(refs) AS ref")
        .join(inside_nodes.selectExpr("id AS ref", "region_id"), "ref")
        .groupBy("id", "region_id")
        .agg(expr("collect_set(ref) AS refs_inside"))
    )
    ways = stage(ways.join(way_regions, "id"))
    outside_refs = ways.selectExpr(
        "explode(array_except(nds.ref, refs_inside)) AS id", "region_id"
    )
    outside_nodes = nodes.join(stage_keys(outside_refs.distinct()), "id")
    nodes_and_ways = inside_nodes.unionByName(outside_nodes).unionByName(
        ways.select(*columns)
    )

    members = relations.selectExpr("id AS relation_id", "explode(members) AS member")
    members = members.selectExpr(
        "relation_id", "member.type", "member.ref AS id"
    ).distinct()
    relation_regions = nodes_and_ways.join(stage_keys(members), ELEMENT_KEY).selectExpr(
        "relation_id AS id", "region_id"
    )
    extracts = nodes_and_ways.unionByName(
        relations.join(relation_regions.distinct(), "id")
    )
    return extracts.dropDuplicates([*ELEMENT_KEY, "region_id"])


def compute_tile_windows(regions: DataFrame) -> DataFrame:
    """Compute the first and last tile column and row for each ``region_id`` and pyramid ``zoom``."""
    south, north = (
        f"least(greatest({edge}, -{MAX_LATITUDE}D), {MAX_LATITUDE}D)"
        for edge in ("south", "north")
    )
    diagonal = (
        f"array(struct(west AS x, {south} AS y), struct(east AS x, {north} AS y))"
    )
    tile_range = grid.bbox_to_tile_range("zoom")
    return (
        regions.withColumn(
            "lonlat", geometry.geometry_from_vertices("'LineString'", diagonal)
        )
        .withColumn("geom", grid.to_metres("lonlat"))
        .withColumns(geometry.bounding_box("geom"))
        .selectExpr("*", f"explode(sequence({MIN_ZOOM}, {CELL_ZOOM})) AS zoom")
        .withColumns(tile_range)
        .select("region_id", "zoom", *tile_range)
    )


def join_tile_windows(tiles: DataFrame, windows: DataFrame) -> DataFrame:
    """Join each row to every tile window that contains its tile, adding the ``region_id``."""
    # Use the ancestor tile at the lowest zoom as the join key.
    for axis in ("col", "row"):
        ancestor, first, last = (
            f"shiftright({prefix}_{axis}, zoom - {MIN_ZOOM})"
            for prefix in ("tile", "first", "last")
        )
        windows = windows.withColumn(
            f"top_{axis}", expr(f"explode(sequence({first}, {last}))")
        )
        tiles = tiles.withColumn(f"top_{axis}", expr(ancestor))
    return tiles.join(stage_keys(windows), ["zoom", "top_col", "top_row"]).filter(
        "tile_col BETWEEN first_col AND last_col AND tile_row BETWEEN first_row AND last_row"
    )
