"""Decode published vector tiles to inspect what a web map will receive."""

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from roofmatch.functions.grid import TILE_COLUMNS
from roofmatch.functions.vector_tile import (
    BYTES,
    FEATURE_TAGS,
    LAYER_EXTENT,
    LAYER_FEATURE,
    LAYER_KEY,
    LAYER_TITLE,
    LAYER_VALUE,
    TILE_LAYER,
    VALUE_INT,
)
from roofmatch.storage.files import load_files

_SUMMARY_SCHEMA = pa.struct(
    {
        "layer": pa.string(),
        "extent": pa.int32(),
        "n_features": pa.int64(),
        "weight": pa.int64(),
    }
)
# Most tiles are tiny, and by default Spark would start a task for every few dozen. Coalescing would
# cause skew: files are assigned to partitions by size, so one task would get all the large ones.
_TILE_READ_SETTINGS = {
    "spark.sql.files.openCostInBytes": "2k",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def inspect_tiles(spark: SparkSession, tiles_dir: str) -> DataFrame:
    """Return each tile file's coordinates and ``path, layer, extent, n_features, weight, n_bytes``."""
    files = load_files(
        spark,
        [tiles_dir],
        "binaryFile",
        _TILE_READ_SETTINGS,
        recursiveFileLookup="true",
    )
    summarize_udf = arrow_udf(
        _summarize_tiles, "layer string, extent int, n_features bigint, weight bigint"
    )
    tiles = files.select(
        expr("substring_index(path, '/', -3) AS path"),
        "length",
        summarize_udf("content").alias("tile"),
    )
    coordinate_exprs = (
        f"int(split(path, '[/.]')[{i}]) AS {name}"
        for i, name in enumerate(TILE_COLUMNS)
    )
    return tiles.selectExpr(*coordinate_exprs, "path", "tile.*", "length AS n_bytes")


def _summarize_tiles(contents: pa.Array) -> pa.Array:
    tiles = (memoryview(content.as_buffer()).cast("B") for content in contents)
    return pa.array(map(_summarize_tile, tiles), _SUMMARY_SCHEMA)


def _summarize_tile(tile: memoryview) -> tuple[str, int, int, int]:
    """Return the name, extent, feature count and total weight of the tile's first layer.

    Only the tags of each feature are read, and identical tag lists are decoded once.
    """
    layer = defaultdict(list)
    counts_by_tags = Counter()
    for field, value in _fields(_get_first_field(tile, TILE_LAYER)):
        if field == LAYER_FEATURE:
            counts_by_tags[bytes(_get_first_field(value, FEATURE_TAGS))] += 1
        else:
            layer[field].append(value)
    weight = 0
    for tags, n_features in counts_by_tags.items():
        tag_indices = _iter_varints(tags)
        for key, value in zip(tag_indices, tag_indices):
            if layer[LAYER_KEY][key] == b"weight":
                weight += n_features * _get_first_field(
                    layer[LAYER_VALUE][value], VALUE_INT
                )
    name = str(layer[LAYER_TITLE][0], "utf-8")
    extent = layer[LAYER_EXTENT][0]
    return name, extent, counts_by_tags.total(), weight


def _read_varint(message: memoryview | bytes, offset: int) -> tuple[int, int]:
    """Decode the varint at ``offset`` and return its value and the next offset."""
    if (byte := message[offset]) < 128:
        return byte, offset + 1
    high_bits, next_offset = _read_varint(message, offset + 1)
    return high_bits << 7 | byte & 127, next_offset


def _iter_varints(packed: bytes) -> Iterator[int]:
    offset = 0
    while offset < len(packed):
        value, offset = _read_varint(packed, offset)
        yield value


def _fields(message: memoryview) -> Iterator[tuple[int, int | memoryview]]:
    """Yield each protobuf field's number and value. Length-delimited values are not decoded."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        value, offset = _read_varint(message, offset)
        if tag & 7 == BYTES:
            value, offset = message[offset : offset + value], offset + value
        yield tag >> 3, value


def _get_first_field(message: memoryview, field_number: int) -> int | memoryview:
    return next(value for field, value in _fields(message) if field == field_number)
