"""Test operators on overlapping random lattice shapes with shared edges and vertices on edges."""

import random

import pytest

from roofmatch.operators.blocks import find_blocks
from roofmatch.operators.proximity import with_nearest_building
from tests.bruteforce.land import Feature, find_nearby_pairs
from tests.bruteforce.plane import (
    Shape,
    box,
    find_connected_components,
    covered_area,
    find_geometry_defect,
)
from tests.support import assert_same_rows, create_features_df

# Lattice spacing in degrees (about 14 m). Four grid cells meet at the lattice origin.
STEP = 2**-13
NOTCHED_SHELL = [
    (-3, -3),
    (3, -3),
    (3, 3),
    (1, 3),
    (-1, -1),
    (-2, 3),
    (-3, 2),
    (-3, -3),
]


def generate_valid_polygons(seed, count, with_holes=False):
    """Generate valid polygons with vertices up to three steps from the origin on each axis."""
    rng, polygons = random.Random(seed), []

    def generate_ring():
        corners = [
            (rng.randint(-3, 3), rng.randint(-3, 3)) for _ in range(rng.randint(2, 7))
        ]
        return (
            box(*corners[0], *corners[1])
            if len(corners) == 2
            else [*corners, corners[0]]
        )

    while len(polygons) < count:
        has_hole = with_holes and len(polygons) % 2
        shape = Shape(
            "Polygon",
            [[NOTCHED_SHELL, generate_ring()] if has_hole else [generate_ring()]],
        )
        if not find_geometry_defect(shape):
            polygons.append(shape)
    return polygons


def projected(shapes):
    return [Feature("", n, shape.projected(), {}) for n, shape in enumerate(shapes)]


def test_block_area_equals_union_area(spark):
    shapes = [
        shape.shifted(-900_000 + 10 * (n // 4), 400_000).scaled(STEP)
        for n, shape in enumerate(generate_valid_polygons(seed=1, count=600))
    ]
    buildings = projected(shapes)
    edges = [
        (a, b)
        for a, b in find_nearby_pairs(buildings, buildings)
        if a.shape.intersects(b.shape)
    ]
    expected = [
        covered_area([b.shape for b in block], 1)
        for block in find_connected_components(edges)
    ]
    _, areas_df = find_blocks(create_features_df(spark, "osm", shapes))
    assert sorted(row.area for row in areas_df.collect()) == pytest.approx(
        sorted(expected), abs=1e-5
    )


def test_finds_nearest_building_across_cell_boundaries(spark):
    polygons = generate_valid_polygons(seed=3, count=80)
    west = [
        shape.shifted(-4.1, n % 5).scaled(STEP) for n, shape in enumerate(polygons[:40])
    ]
    east = [
        shape.shifted(3.9, -(n % 5)).scaled(STEP)
        for n, shape in enumerate(polygons[40:])
    ]
    expected = []
    for footprint in projected(west):
        distances = {b.id: footprint.shape.distance(b.shape) for b in projected(east)}
        nearby = {
            way_id: distance for way_id, distance in distances.items() if distance <= 50
        }
        min_distance = min(nearby.values(), default=None)
        nearest_id = min(
            (way_id for way_id in nearby if nearby[way_id] <= min_distance + 0.001),
            default=None,
        )
        expected.append((footprint.id, nearest_id, min_distance, len(nearby)))
    actual_df = with_nearest_building(
        create_features_df(spark, "bing", west),
        create_features_df(spark, "osm", east),
        50.0,
    )
    assert_same_rows(actual_df.select("id", "way_id", "distance", "n_nearby"), expected)
