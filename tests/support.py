"""Test helpers for building DataFrames from shapes and comparing them with expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from roofmatch.functions.geometry import GEOMETRY_TYPE
from roofmatch.operators.features import stage_features
from roofmatch.storage.store import Store
from tests.bruteforce.plane import Shape

_POSITION = pa.struct({"x": pa.float64(), "y": pa.float64()})
_GEOMETRY = pa.struct(
    {"gtype": pa.string(), "parts": pa.list_(pa.list_(pa.list_(_POSITION)))}
)


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, with timestamps in UTC."""
    return _table_to_tuples(df.toArrow())


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the Parquet tables in a directory and return the rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).fetchall()


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, with float tolerances of 1e-9 (rel) or 2e-6 (abs)."""

    def sort_key(row):
        non_float_values = [str(value) for value in row if not isinstance(value, float)]
        return non_float_values, [
            round(value, 2) for value in row if isinstance(value, float)
        ]

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
        return a == b

    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(values_match, actual_row, expected_row)
        ):
            pytest.fail(
                f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
            )
    assert len(actual) == len(expected)


def shape_from_stored_geometry(gtype: str, parts: list) -> Shape:
    """Convert a stored geometry to a plain Python Shape."""
    return Shape(
        gtype, [[[(p["x"], p["y"]) for p in ring] for ring in rings] for rings in parts]
    )


def to_geometry_array(shapes: Iterable[Shape | None]) -> pa.Array:
    """Convert shapes to the Arrow array that a UDF receives for a geometry column."""
    return pa.array(
        [shape and (shape.gtype, shape.polygons) for shape in shapes], _GEOMETRY
    )


def create_features_df(
    spark: SparkSession, source: str, shapes: Iterable[Shape]
) -> DataFrame:
    """Create staged features from lon/lat shapes, using each shape's index as its id."""
    rows = [
        (source, n, "", "", (shape.gtype, shape.polygons))
        for n, shape in enumerate(shapes)
    ]
    schema = f"source string, id bigint, name string, building_type string, lonlat {GEOMETRY_TYPE}"
    return stage_features(spark.createDataFrame(rows, schema).coalesce(2))


def get_executed_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


class Crash(Exception):
    """A simulated application crash."""


class CrashingStore(Store):
    """A store that crashes in a given commit, just before or after publishing the commit record."""

    def __init__(
        self, spark: SparkSession, path: str, in_commit: int, publishes: bool = False
    ):
        super().__init__(spark, path)
        self._in_commit = in_commit
        self._publishes = publishes

    def _publish(self, record: dict) -> None:
        should_crash = record["number"] + 1 == self._in_commit
        if self._publishes or not should_crash:
            super()._publish(record)
        if should_crash:
            raise Crash
