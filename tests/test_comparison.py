"""Tests for the matching rules on known cases, and stress tests for the spatial join."""

import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from roofmatch.operators.comparison import Comparison
from roofmatch.operators.cover import explode_to_cells
from roofmatch.operators.spatial_join import find_candidate_pairs
from roofmatch.storage import scratch
from tests.bruteforce.land import Diff, Feature
from tests.bruteforce.plane import Shape, box, project, point_to_tile
from tests.support import assert_same_rows, get_executed_plan, create_features_df
from tests.village import CELL_BORDER, U_SHAPE, circle


def make_shape_in_degrees(*rings, gtype="Polygon", north=0):
    """Build a lon/lat shape from rings whose coordinates are in units of about one metre."""
    return (
        Shape(gtype, [list(rings)]).shifted(1_010_003, 5_000_007 + north).scaled(1e-5)
    )


def test_each_matching_rule_gives_expected_outcome(spark):
    footprint = box(0, 0, 30, 30)
    cases = [
        ("centroid", box(5, 5, 35, 35), [footprint]),
        ("area", box(-1, -1, 90, 90), [footprint]),
        ("unresolved", box(25, 0, 55, 30), [footprint]),
        ("unresolved", box(30, 30, 60, 60), [footprint]),
        ("alone", box(31, 0, 61, 30), [footprint]),
        ("alone", U_SHAPE, [box(8, 7, 22, 21)]),
        ("unresolved", U_SHAPE, [box(8, 7, 22, 21), box(-9, 11, 2, 18)]),
    ]
    buildings = [
        make_shape_in_degrees(ring, north=200 * n)
        for n, (_, ring, _) in enumerate(cases)
    ]
    footprints = [
        make_shape_in_degrees(ring, north=200 * n)
        for n, (*_, rings) in enumerate(cases)
        for ring in rings
    ]
    comparison = Comparison(
        create_features_df(spark, "bing", footprints),
        create_features_df(spark, "osm", buildings),
    )
    outcomes = comparison.labelled_buildings().select("id", "outcome")
    assert_same_rows(outcomes, [(n, case[0]) for n, case in enumerate(cases)])


def test_area_rule_skips_multipolygons(spark):
    footprints = create_features_df(
        spark, "bing", [make_shape_in_degrees(box(0, 0, 30, 30), gtype="MultiPolygon")]
    )
    buildings = create_features_df(
        spark, "osm", [make_shape_in_degrees(box(-1, -1, 90, 90))]
    )
    assert (
        Comparison(footprints, buildings).labelled_buildings().first().outcome
        == "unresolved"
    )


@pytest.mark.parametrize("max_broadcast_keys", [scratch.MAX_BROADCAST_KEYS, 0])
def test_shapes_of_all_sizes_are_paired_exactly_once_per_cell(
    spark, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    rng = random.Random(5)

    def generate_triangle():
        size = 10 ** rng.uniform(1, 4.2)
        x = rng.gauss(0, 900)
        y = rng.gauss(0, 900)
        vertices = [(x + rng.gauss(0, size), y + rng.gauss(0, size)) for _ in range(3)]
        return (
            Shape("Polygon", [[[*vertices, vertices[0]]]])
            .shifted(CELL_BORDER, 0)
            .scaled(1e-5)
        )

    shapes_by_source = {
        source: [generate_triangle() for _ in range(70)] for source in ("bing", "osm")
    }
    comparison = Comparison(
        *(create_features_df(spark, *item) for item in shapes_by_source.items())
    )
    footprints, buildings = (
        [Feature(source, n, shape.projected(), {}) for n, shape in enumerate(shapes)]
        for source, shapes in shapes_by_source.items()
    )
    expected_diff = Diff(footprints, buildings)
    assert_same_rows(
        comparison.contacts().select("cell_col", "cell_row", "line_id", "way_id"),
        [
            (*cell, pair.footprint.id, pair.building.id)
            for pair in expected_diff.pairs
            for cell in pair.cells
        ],
    )
    assert_same_rows(
        comparison.rows().select("cell_col", "cell_row", "source", "id"),
        [(*cell, source, feature.id) for cell, source, feature in expected_diff.rows],
    )


def test_duplicate_geometries_on_both_sides_produce_one_link(spark):
    footprints = create_features_df(
        spark, "bing", [make_shape_in_degrees(box(0, 0, 9, 9))] * 3000
    )
    buildings = create_features_df(
        spark, "osm", [make_shape_in_degrees(box(1, 1, 10, 10))] * 2000
    )
    comparison = Comparison(footprints, buildings)
    assert_same_rows(
        comparison.links.select("n_footprints", "n_buildings"), [(3000, 2000)]
    )
    assert_same_rows(comparison.rows().groupBy("source").count(), [("both", 2000)])


def test_continent_sized_footprint_is_compared_in_every_cell(spark):
    ring = box(1.0, 31.0, 41.0, 61.0)
    footprints = create_features_df(spark, "bing", [Shape("Polygon", [[ring]])])
    comparison = Comparison(
        footprints,
        create_features_df(spark, "osm", [make_shape_in_degrees(box(0, 0, 9, 9))]),
    )
    (west, south), (east, north) = (
        point_to_tile(*project(*ring[corner]), 12) for corner in (0, 2)
    )
    n_cells = (east - west + 1) * (south - north + 1)
    counts = comparison.rows().groupBy("source").count()
    assert_same_rows(counts, [("both", 1), ("bing", n_cells - 1)])


def test_spatial_join_uses_sort_merge_equi_join(spark, capsys):
    input_dfs = (
        create_features_df(spark, source, [make_shape_in_degrees(box(0, 0, 9, 9))])
        for source in ("bing", "osm")
    )
    plan = get_executed_plan(
        find_candidate_pairs(*map(explode_to_cells, input_dfs)), capsys
    )
    assert "SortMergeJoin [square" in plan
    assert "Cartesian" not in plan
    assert "NestedLoop" not in plan


def test_each_join_side_shuffles_and_sorts_geometry_once(spark, capsys):
    input_dfs = (
        create_features_df(spark, source, [make_shape_in_degrees(box(0, 0, 9, 9))])
        for source in ("bing", "osm")
    )
    find_candidate_pairs(*map(explode_to_cells, input_dfs)).explain("formatted")
    geometry_node_pattern = r"\) (Exchange|Sort)\nInput .*\b(?:geom|shape|first|a|b)#"
    assert (
        re.findall(geometry_node_pattern, capsys.readouterr().out)
        == ["Exchange", "Sort"] * 2
    )


def test_labels_rows_without_shuffle_when_links_exceed_broadcast_limit(
    spark, monkeypatch, capsys
):
    footprints = [
        make_shape_in_degrees(box(x, 0, x + 10, 10)) for x in range(0, 9000, 50)
    ]
    building_bounds = [
        (1, 1, 11, 11),
        (-1, -1, 30, 30),
        (9, 0, 19, 10),
        (20, 20, 30, 30),
    ]
    buildings = [
        make_shape_in_degrees(box(x + west, south, x + east, north))
        for x, (west, south, east, north) in zip(
            range(0, 9000, 50), building_bounds * 45
        )
    ]
    input_dfs = create_features_df(spark, "bing", footprints), create_features_df(
        spark, "osm", buildings
    )
    comparison = Comparison(*input_dfs)
    expected = comparison.rows(keep_unresolved=True)
    assert expected.select("outcome").distinct().count() == 4
    monkeypatch.setattr(scratch, "MAX_BROADCAST_KEYS", 20)
    actual = comparison.rows(keep_unresolved=True)
    assert actual.dtypes == expected.dtypes
    assert sorted(map(str, actual.collect())) == sorted(map(str, expected.collect()))
    assert " Exchange " not in get_executed_plan(actual, capsys)


def test_large_polygon_candidate_pairs_are_spread_across_partitions(spark):
    offsets = range(0, 710, 5)
    small_footprints = create_features_df(
        spark,
        "bing",
        [
            make_shape_in_degrees(box(x, y, x + 3, y + 3))
            for x in offsets
            for y in offsets
        ],
    )
    large_building = create_features_df(
        spark, "osm", [make_shape_in_degrees(circle(355, 355, 520, 200))]
    )
    pairs = find_candidate_pairs(
        explode_to_cells(small_footprints), explode_to_cells(large_building)
    )
    partition_sizes = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(offsets) ** 2 > 20_000
    assert max(partition_sizes) < sum(partition_sizes) / 2
