"""Tests for queries with multiple valid results: estimates, samples, simplified shapes and ids."""

import json
import math

from roofmatch.plans import ingest
from roofmatch.session import derive_session
from tests.bruteforce.plane import find_geometry_defect
from tests.support import assert_same_rows, collect_rows


def test_feature_ids_are_unique_and_independent_of_partitioning(spark, land):
    actual = collect_rows(ingest.stable_footprint_ids(spark, land.folder))
    expected = [
        (f.id, ids[0], len(ids), ids.index(f.id) + 1) for f, ids in land.copies.items()
    ]
    assert_same_rows(
        [(line_id, *duplicate_info) for line_id, _, *duplicate_info in actual], expected
    )
    assert len({feature_id for _, feature_id, *_ in actual}) == len(actual)
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    assert_same_rows(
        ingest.stable_footprint_ids(derive_session(spark, spark_conf), land.folder),
        actual,
    )
