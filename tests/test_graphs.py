"""Test connected components, matching and clustering.

Per-task limits are set low so that the input must be processed across multiple tasks.
"""

import random
from itertools import pairwise

import pytest

from roofmatch.operators.comparison import Comparison
from roofmatch.operators.components import connected_components
from roofmatch.operators.density import find_density_clusters
from roofmatch.operators.matching import (
    MAX_CROSS_JOIN_DUPLICATES,
    match_greedily,
    match_one_to_one,
)
from tests.bruteforce import conflation
from tests.bruteforce.land import group_by
from tests.bruteforce.plane import Shape, box, find_connected_components
from tests.support import assert_same_rows, create_features_df, collect_rows


def take_in_order(pairs):
    matched_footprints = set()
    matched_buildings = set()
    for _, line_id, way_id in sorted(pairs):
        if line_id not in matched_footprints and way_id not in matched_buildings:
            matched_footprints.add(line_id)
            matched_buildings.add(way_id)
            yield line_id, way_id


def test_connected_components_of_path_star_and_random_edges(spark):
    rng = random.Random(2)
    edges = [*pairwise(range(1500)), *((2000, n) for n in range(2001, 2700))]
    edges += [
        (rng.randrange(3000, 3500), rng.randrange(3000, 3500)) for _ in range(200)
    ]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame(edges, "u long, v long")
    labels = collect_rows(connected_components(edges_df, edges_per_task=200))
    actual = [
        sorted(node for node, _ in group)
        for group in group_by(labels, lambda row: row[1]).values()
    ]
    assert sorted(actual) == sorted(map(sorted, find_connected_components(edges)))


@pytest.mark.parametrize("pairs_per_task", [1000, 150])
def test_greedy_matching_resolves_long_chain_of_conflicting_pairs(
    spark, pairs_per_task
):
    rng = random.Random(3)
    chain = [(n, n // 2, (n + 1) // 2) for n in range(400)]
    random_pairs = {
        (rng.randrange(900, 915), rng.randrange(900, 915)) for _ in range(90)
    }
    pairs = chain + [(rng.randrange(3), *pair) for pair in sorted(random_pairs)]
    pairs_df = spark.createDataFrame(pairs, "cost int, line_id long, way_id long")
    assert_same_rows(
        match_greedily(pairs_df, pairs_per_task).select("line_id", "way_id"),
        take_in_order(pairs),
    )


def test_matching_duplicate_geometries_equals_matching_all_pairs(spark):
    def create_duplicates_df(source, counts_by_x):
        boxes = [
            box(x, 0, x + 20, 20)
            for x, count in counts_by_x.items()
            for _ in range(count)
        ]
        random.Random(4).shuffle(boxes)
        return create_features_df(
            spark, source, [Shape("Polygon", [[ring]]).scaled(1e-5) for ring in boxes]
        )

    over_limit = MAX_CROSS_JOIN_DUPLICATES + 1
    comparison = Comparison(
        create_duplicates_df("bing", {10: 3 * over_limit, 14: over_limit, 13: 2}),
        create_duplicates_df("osm", {12: 2 * over_limit, 17: 3 * over_limit, 10: 3}),
    )
    pairs_df = comparison.per_pair(comparison.matches())
    expected = take_in_order(
        collect_rows(pairs_df.selectExpr("-round(iou, 6)", "line_id", "way_id"))
    )
    assert_same_rows(match_one_to_one(comparison).select("line_id", "way_id"), expected)


def test_density_clustering_handles_dense_points_duplicates_and_outliers(spark):
    rng = random.Random(6)
    points = [(rng.uniform(-900, 900), rng.uniform(-900, 900)) for _ in range(420)]
    points += [(rng.gauss(0, 30), rng.gauss(0, 30)) for _ in range(300)]
    points += [(5000.0, 0.0)] * 4 + [(5100.0, 0.0), (5200.0, 0.0), (5300.5, 0.0)]
    rows = [(n, *point) for n, point in enumerate(points)]
    actual_df = find_density_clusters(
        spark.createDataFrame(rows, "id long, x double, y double"), 100.0, 5
    )
    assert_same_rows(
        actual_df, conflation.density_clusters(dict(enumerate(points)), 100, 5)
    )
