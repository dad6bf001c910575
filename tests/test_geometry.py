"""Test the batch geometry functions against brute-force references on a coarse lattice.

The lattice makes shared vertices, shared edges and points on edges common.
"""

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roofmatch.functions.batches import GeometryBatch
from roofmatch.functions.overlay import find_relations
from roofmatch.functions.preparation import prepare_batch
from roofmatch.functions.tile_runs import find_tile_runs
from roofmatch.functions.validity import DEGREE_LIMITS, find_validation_errors
from tests.bruteforce.plane import (
    EARTH_CIRCUMFERENCE,
    Shape,
    box,
    covered_area,
    find_geometry_defect,
)
from tests.support import to_geometry_array, shape_from_stored_geometry
from tests.village import POLYGON_CASES

property_test_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def _sort_by_polar_angle(corners):
    x, y = (sum(axis) / len(corners) for axis in zip(*corners))
    return sorted(corners, key=lambda p: math.atan2(p[1] - y, p[0] - x))


def _make_valid(shape):
    candidates = (
        shape,
        Shape("Polygon", [shape.rings[:1]]),
        Shape("Point", [[shape.points[:1]]]),
    )
    return next(
        candidate for candidate in candidates if not find_geometry_defect(candidate)
    )


points = st.tuples(st.integers(0, 8), st.integers(0, 8))
point_lists = st.lists(points, min_size=3, max_size=7)
rings = st.one_of(
    st.builds(
        lambda corners: [*corners, corners[0]],
        point_lists | point_lists.map(_sort_by_polar_angle),
    ),
    st.builds(
        lambda corner, size: box(*corner, corner[0] + size, corner[1] + size),
        points,
        st.integers(1, 3),
    ),
)
polygons = st.builds(
    lambda shell, holes: [shell, *holes],
    rings | st.just(box(0, 0, 9, 9)),
    st.lists(rings, max_size=2),
)
shapes = st.one_of(
    st.builds(lambda polygon: Shape("Polygon", [polygon]), polygons),
    st.builds(lambda ring: Shape("Polygon", [[ring]]), rings),
    st.builds(lambda *parts: Shape("MultiPolygon", list(parts)), polygons, polygons),
    st.builds(lambda line: Shape("LineString", [[line]]), point_lists),
)
valid_shapes = shapes.map(_make_valid)


@pytest.mark.parametrize("case", POLYGON_CASES)
def test_polygon_cases_report_expected_validation_error(case):
    parts, reason = POLYGON_CASES[case]
    shape = Shape("MultiPolygon", parts)
    assert (
        find_validation_errors(to_geometry_array([shape])).to_pylist()
        == [reason]
        == [find_geometry_defect(shape)]
    )


@property_test_settings
@given(st.lists(shapes | st.none(), max_size=12))
def test_validation_errors_match_reference(batch):
    actual = find_validation_errors(to_geometry_array(batch), DEGREE_LIMITS)
    assert actual.to_pylist() == [
        shape and find_geometry_defect(shape) for shape in batch
    ]


@property_test_settings
@given(st.lists(valid_shapes | shapes | st.none(), max_size=8))
def test_prepare_batch_projects_normalizes_and_measures_shapes(batch):
    # Use a lattice spacing of 1/8192 degree (about 14 m), far from the origin.
    batch = [shape and shape.scaled(2**-13).shifted(-150, 60) for shape in batch]
    for shape, result in zip(
        batch, prepare_batch(to_geometry_array(batch)).to_pylist()
    ):
        prepared = result["prepared"]
        assert (prepared is None) == (
            shape is None or find_geometry_defect(shape) is not None
        )
        if prepared:
            expected = shape.projected().canonical()
            rings = sorted(
                shape_from_stored_geometry(shape.gtype, prepared["parts"]).rings
            )
            rings = rings if shape.is_areal else [min(rings[0], rings[0][::-1])]
            for ring, expected_ring in zip(rings, sorted(expected.rings), strict=True):
                assert ring == [
                    pytest.approx(point, abs=1e-6) for point in expected_ring
                ]
            measures = prepared["area"], prepared["x"], prepared["y"]
            assert measures == pytest.approx(
                (expected.area, *expected.centroid), abs=1e-5
            )


@property_test_settings
@given(st.lists(st.tuples(valid_shapes, valid_shapes, points), min_size=1, max_size=6))
def test_spatial_relations_match_reference(cases):
    a, b = (
        to_geometry_array(case[side].canonical() for case in cases) for side in (0, 1)
    )
    x, y = (pa.array([float(point[axis]) for *_, point in cases]) for axis in (0, 1))
    for (left, right, point), actual in zip(
        cases, find_relations(a, b, x, y).to_pylist()
    ):
        assert actual == {
            "intersects": left.intersects(right),
            "overlap": pytest.approx(covered_area([left, right], 2), abs=1e-9),
            "holds_point": left.holds(point),
        }


@property_test_settings
@given(st.lists(valid_shapes, min_size=1, max_size=5))
def test_tile_runs_match_reference(batch):
    tile_size = EARTH_CIRCUMFERENCE / 2**12
    batch = [
        shape.scaled(tile_size * math.pi / 4).shifted(123.4, 567.8) for shape in batch
    ]
    for shape, runs in zip(
        batch,
        find_tile_runs(GeometryBatch.of(to_geometry_array(batch)), 12).to_pylist(),
    ):
        tiles = [
            (col, run["row"])
            for run in runs
            for col in range(run["first"], run["last"] + 1)
        ]
        assert sorted(tiles) == sorted(shape.tiles(12))


def test_large_polygon_yields_one_tile_run_per_row():
    large_polygon = Shape(
        "Polygon",
        [[box(1, 1, EARTH_CIRCUMFERENCE / 4 - 1, EARTH_CIRCUMFERENCE / 4 - 1)]],
    )
    (runs,) = find_tile_runs(
        GeometryBatch.of(to_geometry_array([large_polygon])), 12
    ).to_pylist()
    assert runs == [
        {"row": row, "first": 2048, "last": 3071} for row in range(1024, 2048)
    ]
