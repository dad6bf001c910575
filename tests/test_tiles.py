"""Tests for vector tiles and simplified feature tables, with an independent MVT decoder."""

import json
from itertools import islice
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roofmatch.functions import geometry
from roofmatch.operators.pyramid import build_pyramid
from roofmatch.plans import inputs
from roofmatch.sinks.combined import write_combined
from roofmatch.sources.vector_tiles import inspect_tiles
from tests.bruteforce.land import group_by
from tests.support import get_executed_plan


def decode_varints(byte_iter):
    """Yield the varints decoded from an iterator of bytes."""
    for byte in byte_iter:
        groups = [byte]
        while groups[-1] > 127:
            groups.append(next(byte_iter))
        yield sum(group % 128 * 128**i for i, group in enumerate(groups))


def fields(message, field_number):
    """Yield the values of one field of a protocol buffer message."""
    byte_iter = iter(message)
    for key in decode_varints(byte_iter):
        value = next(decode_varints(byte_iter))
        value = bytes(islice(byte_iter, value)) if key % 8 == 2 else value
        if key // 8 == field_number:
            yield value


def decode_paths(commands):
    paths, cursor, varints = [], (0, 0), decode_varints(iter(commands))
    for command in varints:
        if command % 8 == 7:
            paths[-1].append(paths[-1][0])
            continue
        if command % 8 == 1:
            paths.append([])
        for _ in range(command // 8):
            cursor = tuple(
                coord + (zigzag // 2 ^ -(zigzag % 2))
                for coord, zigzag in zip(cursor, varints)
            )
            paths[-1].append(cursor)
    return paths


def decode(path):
    """Yield the attributes, geometry type and paths of each feature in a tile file."""
    (layer,) = fields(path.read_bytes(), 3)
    (version,), (name,), (extent,) = (fields(layer, field) for field in (15, 1, 5))
    assert (version, name, extent) == (2, b"msft_buildings", 4096)
    keys = [key.decode() for key in fields(layer, 3)]
    values = [
        [*fields(value, 4), *map(bool, fields(value, 7))][0]
        for value in fields(layer, 4)
    ]
    for feature in fields(layer, 2):
        (tags,), (geometry_type,), (commands,) = (
            fields(feature, field) for field in (2, 3, 4)
        )
        indexes = decode_varints(iter(tags))
        attributes = {keys[key]: values[value] for key, value in zip(indexes, indexes)}
        yield attributes, geometry_type, decode_paths(commands)


def decode_all_tiles(tiles_dir):
    files = Path(tiles_dir).glob("*/*/*.mvt")
    return {
        tuple(map(int, path.with_suffix("").parts[-3:])): list(decode(path))
        for path in files
    }


def test_large_tiles_are_distributed_across_partitions(spark, tmp_path):
    # Synthetic tile: a layer with one feature, plus a padding field that readers skip.
    tile = bytes([26, 9, 10, 1, 97, 40, 64, 18, 2, 18, 0])
    padding = bytes([34, 128, 128, 64]) + bytes(1 << 20)
    (tmp_path / "12" / "0").mkdir(parents=True)
    for row in range(2000):
        (tmp_path / "12" / "0" / f"{row}.mvt").write_bytes(tile + padding * (row < 40))
    tiles_df = inspect_tiles(spark, str(tmp_path)).selectExpr(
        "spark_partition_id()", "n_bytes"
    )
    partitions = group_by(tiles_df.collect(), lambda row: row[0]).values()
    partition_bytes = [sum(row.n_bytes for row in rows) for rows in partitions]
    assert sum(partition_bytes) == 2000 * len(tile) + 40 * len(padding)
    assert max(partition_bytes) <= 16 << 20


def test_pyramid_does_not_recompute_input(spark, land, capsys):
    features_df = build_pyramid(inputs.comparison(spark, land.folder).rows())
    assert "Join" not in get_executed_plan(features_df, capsys)


def read_combined_features(output_dir):
    for path in output_dir.glob("*/*.geojson"):
        cell = int(path.parent.name), int(path.stem)
        for feature in map(json.loads, path.read_bytes().splitlines()):
            yield cell, feature["properties"], feature["geometry"]


def test_large_group_is_written_as_single_feature(spark, tmp_path):
    points_df = spark.range(150_000).selectExpr(
        "id",
        "double(id) AS x",
        "0D AS y",
        "1 AS cell_col",
        "2 AS cell_row",
        "'bing' AS source",
    )
    points_df = points_df.selectExpr("*", "'' AS name", "'' AS building_type")
    points_df = points_df.withColumn("geom", geometry.make_point())
    assert write_combined(points_df, str(tmp_path)).first().n_points == 150_000
    ((_, _, geom),) = read_combined_features(tmp_path)
    assert geom["coordinates"] == [[x, 0] for x in range(150_000)]
