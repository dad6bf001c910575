"""Screen footprints for conflicts with other map features before import."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roofmatch.functions import geometry, grid
from roofmatch.operators.cover import explode_to_cells
from roofmatch.operators.features import (
    build_unvalidated_features,
    build_valid_features,
)
from roofmatch.operators.skew import skew_join
from roofmatch.operators.spatial_join import find_intersections
from roofmatch.sources.relations import assemble_relation_outlines
from roofmatch.sources.ways import (
    assemble_geometries,
    get_distinct_ways,
    get_node_positions,
    filter_tagged_buildings,
)
from roofmatch.storage.scratch import stage

# Maps each flag column to the obstacle geometry type that sets it.
OBSTACLE_FLAGS = {
    "on_relation": "MultiPolygon",
    "on_node": "Point",
    "on_road": "LineString",
}

# Split roads into segments of this many edges to limit the candidate pairs a long road produces.
_EDGES_PER_SEGMENT = 4


def stage_obstacles(elements: DataFrame) -> DataFrame:
    """Stage features for roads and for buildings that are mapped as a relation or a node."""
    relations = build_valid_features(
        assemble_relation_outlines(elements).select("id", "lonlat")
    )
    nodes = (
        get_node_positions(filter_tagged_buildings(elements, "node"), "id")
        .withColumn("lonlat", geometry.make_point())
        .filter(grid.is_projectable("lonlat"))
    )
    nodes_and_roads = nodes.select("id", "lonlat").unionByName(
        _build_road_segments(elements)
    )
    return stage(relations.unionByName(build_unvalidated_features(nodes_and_roads)))


def _build_road_segments(elements: DataFrame) -> DataFrame:
    roads = get_distinct_ways(elements.filter("tags['highway'] IS NOT NULL"))
    start_indexes = f"sequence(1, greatest(n_points - 1, 1), {_EDGES_PER_SEGMENT})"
    segment_parts = (
        f"array(array(slice(lonlat.parts[0][0], start, {_EDGES_PER_SEGMENT + 1})))"
    )
    return (
        assemble_geometries(roads, get_node_positions(elements), how="inner")
        .filter(grid.is_projectable("lonlat"))
        .selectExpr("id", "lonlat", f"explode({start_indexes}) AS start")
        .withColumn(
            "lonlat", geometry.geometry_from_parts("'LineString'", segment_parts)
        )
        .drop("start")
    )


def with_obstacle_flags(footprints: DataFrame, obstacles: DataFrame) -> DataFrame:
    """Add the ``OBSTACLE_FLAGS``, each true if the footprint intersects that type of obstacle."""
    flag_exprs = (
        expr(f"bool_or(b.geom.gtype = '{gtype}') AS {flag}")
        for flag, gtype in OBSTACLE_FLAGS.items()
    )
    shape_flags = (
        find_intersections(explode_to_cells(footprints), explode_to_cells(obstacles))
        .groupBy("a.shape_id")
        .agg(*flag_exprs)
    )
    return skew_join(footprints, shape_flags, ["shape_id"], "left").fillna(
        False, list(OBSTACLE_FLAGS)
    )
