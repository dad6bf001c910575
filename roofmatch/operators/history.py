"""Compute label history from map edits, for all points in time at once.

Time is measured in integer *steps*, such as days. Every element version, building state and label
has a validity interval from ``since`` (inclusive) to ``until`` (exclusive). Each distinct shape is
compared once, regardless of how many steps it is valid for.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, lit

from roofmatch.functions import geometry
from roofmatch.functions.grid import CELL_COLUMNS
from roofmatch.operators.comparison import COVERED, UNRESOLVED, Comparison
from roofmatch.operators.edits import ELEMENT_KEY
from roofmatch.operators.skew import skew_join
from roofmatch.sources import BOTH, DETECTED, MAPPED
from roofmatch.sources.ways import (
    EXTRACT_COLUMNS,
    get_building_ways,
    get_node_positions,
)
from roofmatch.storage.scratch import stage

# Snapshot rows are valid from ``MIN_STEP``; rows never superseded are valid until ``MAX_STEP``.
MIN_STEP = -(2**30)
MAX_STEP = 2**30

_INTERVAL_COLUMNS = ("since", "until")


def build_element_history(
    elements: DataFrame, edits: DataFrame, step_sql: str
) -> DataFrame:
    """Return every visible element version that is current at some step, with its interval.

    An edit takes effect at the step given by the expression ``step_sql``, unless an equal or
    higher version is in effect by then. Only edited elements are sorted by time.
    """
    columns = (*EXTRACT_COLUMNS, "version")
    snapshot = elements.selectExpr(*columns, "true AS visible", f"{MIN_STEP} AS since")
    updates = edits.selectExpr(*columns, "visible", f"int({step_sql}) AS since")
    value_columns = ", ".join(
        name for name in snapshot.columns if name not in (*ELEMENT_KEY, "since")
    )
    latest_per_step = (
        updates.unionByName(snapshot.join(edits, ELEMENT_KEY, "left_semi"))
        .groupBy(*ELEMENT_KEY, "since")
        .agg(expr(f"max_by(struct({value_columns}), version) AS content"))
        .select(*ELEMENT_KEY, "since", "content.*")
    )
    element_window = Window.partitionBy(*ELEMENT_KEY).orderBy("since")
    max_prior_version = F.max("version").over(
        element_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    edited = (
        latest_per_step.withColumn("earlier", max_prior_version)
        .filter("earlier IS NULL OR version > earlier")
        .withColumn("until", lead("since", 1, MAX_STEP).over(element_window))
        .filter("visible")
        .drop("earlier")
    )
    unchanged = snapshot.join(edits, ELEMENT_KEY, "left_anti").withColumn(
        "until", lit(MAX_STEP)
    )
    return unchanged.unionByName(stage(edited))


def build_outline_history(versions: DataFrame) -> DataFrame:
    """Return one outline per building way and interval in which it and its nodes are unchanged."""
    ways = get_building_ways(versions, *_INTERVAL_COLUMNS)
    way_columns = [name for name in ways.columns if name != "refs"]
    nodes = get_node_positions(versions, "since AS node_since", "until AS node_until")
    vertex_version = """struct(place, x, y,
        greatest(since, node_since) AS since, least(until, node_until) AS until)"""
    vertices_per_interval = """transform(array_distinct(stops.since),
        start -> filter(stops, stop -> stop.since <= start AND start < stop.until))"""
    columns = {
        "source": lit(MAPPED),
        "lonlat": geometry.geometry_from_vertices("gtype", "present"),
        "since": expr("array_max(present.since)"),
        "until": expr("array_min(present.until)"),
    }
    return (
        ways.selectExpr(*way_columns, "posexplode(refs) AS (place, ref)")
        .join(nodes, "ref")
        .filter("node_since < until AND since < node_until")
        .groupBy(*way_columns)
        .agg(expr(f"sort_array(collect_set({vertex_version})) AS stops"))
        .selectExpr(*way_columns, f"explode({vertices_per_interval}) AS present")
        .filter("size(present) = n_points")
        .withColumns(columns)
        .select("id", "name", "building_type", *columns)
    )


def compute_label_intervals(comparison: Comparison) -> DataFrame:
    """Return ``source, id, since, until, label`` for static footprints and versioned buildings.

    The labels at each step equal those from a comparison against the map as of that step.
    """
    features = comparison.features.fillna({"since": MIN_STEP, "until": MAX_STEP})
    intervals_agg = expr("collect_set(struct(since, until, matched)) AS reasons")
    shape_intervals = (
        _compute_intersection_intervals(comparison)
        .groupBy("source", "shape_id")
        .agg(intervals_agg)
    )
    change_points = "filter(concat(reasons.since, reasons.until), step -> since < step AND step < until)"
    boundaries = f"sort_array(array_union(array(since, until), coalesce({change_points}, array())))"
    matched = "array_max(filter(reasons, r -> r.since <= cuts[n] AND cuts[n] < r.until).matched)"
    label = f"""CASE {matched} WHEN true THEN '{BOTH}'
        WHEN false THEN IF(source = '{DETECTED}', '{COVERED}', '{UNRESOLVED}') ELSE source END"""
    return (
        skew_join(features, shape_intervals, ["shape_id", "source"], "left")
        .selectExpr("source", "id", "reasons", f"{boundaries} AS cuts")
        .selectExpr("*", "posexplode(slice(cuts, 2, size(cuts))) AS (n, until)")
        .selectExpr("source", "id", "cuts[n] AS since", "until", f"{label} AS label")
    )


def _compute_intersection_intervals(comparison: Comparison) -> DataFrame:
    """Return the intervals when a shape intersects the other source, with a ``matched`` flag."""
    intersections = comparison.contacts()
    building_intervals = comparison.buildings.selectExpr(
        "shape_id AS building_shape", *_INTERVAL_COLUMNS
    ).distinct()
    candidate_intervals = intersections.join(
        building_intervals, "building_shape"
    ).select(*CELL_COLUMNS, "footprint_shape", *_INTERVAL_COLUMNS)
    candidate_intervals = candidate_intervals.distinct()
    unbounded_links = intersections.selectExpr(
        "*", f"{MIN_STEP} AS since", f"{MAX_STEP} AS until"
    )
    # A footprint that contains a building's centroid without intersecting it (e.g. in a courtyard)
    # matches only while another building makes the footprint a candidate.
    centroid_only_links = (
        comparison.links.filter("NOT intersects")
        .join(intersections, [*CELL_COLUMNS, "building_shape"], "left_semi")
        .join(candidate_intervals, [*CELL_COLUMNS, "footprint_shape"])
    )
    footprints = candidate_intervals.selectExpr(
        f"'{DETECTED}' AS source",
        "footprint_shape AS shape_id",
        *_INTERVAL_COLUMNS,
        "false AS matched",
    )
    buildings = unbounded_links.unionByName(centroid_only_links).selectExpr(
        f"'{MAPPED}' AS source",
        "building_shape AS shape_id",
        *_INTERVAL_COLUMNS,
        "rule != 'none' AS matched",
    )
    return footprints.unionByName(buildings)
