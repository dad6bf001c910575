"""Run-length encoded tile coverage. A run is a tile row with a first and a last column.

Runs keep the array small for a geometry of any size, and Spark explodes them into tiles.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

from roofmatch.functions.batches import (
    AREA,
    GeometryBatch,
    to_list_array,
    group_indices,
    positions_in_group,
    to_struct_array,
    apply_arrow_udf,
)
from roofmatch.functions.edges import Edges, safe_divide
from roofmatch.functions.grid import WORLD_SIZE_METRES

RUNS_TYPE = "array<struct<row: int, first: int, last: int>>"


def tile_runs(geom: Column | str, zoom: Column | str, margin: float = 0.0) -> Column:
    """Return runs of the tiles in a geometry's bounding box that intersect it, borders included.

    With a ``margin`` in metres, tiles within that distance on both axes are also included.
    """

    def compute_runs(geoms: pa.Array, zooms: pa.Array) -> pa.Array:
        return find_tile_runs(GeometryBatch.of(geoms), zooms.to_numpy(), margin)

    return apply_arrow_udf(compute_runs, RUNS_TYPE, geom, zoom)


def tile_count(runs_col: str) -> Column:
    """Return the total number of tiles in an array of runs."""
    return expr(
        f"aggregate({runs_col}, 0, (count, run) -> count + run.last - run.first + 1)"
    )


def find_tile_runs(
    shapes: GeometryBatch, zoom: np.ndarray | int, margin: float = 0.0
) -> pa.ListArray:
    """Compute ``tile_runs`` for each shape in a batch."""
    n_tiles = np.broadcast_to(np.left_shift(1, zoom), len(shapes))
    tile_size = WORLD_SIZE_METRES / n_tiles
    scale = tile_size[shapes.shape_of_point]
    pad = margin / tile_size
    shapes = replace(
        shapes,
        x=(shapes.x + WORLD_SIZE_METRES / 2) / scale,
        y=(WORLD_SIZE_METRES / 2 - shapes.y) / scale,
    )
    west, north, east, south = (
        np.clip(np.floor(bound + sign * pad), 0, n_tiles - 1).astype(int)
        for bound, sign in zip(shapes.boxes, (-1, -1, 1, 1))
    )
    in_one_tile = (west == east) & (north == south)
    single_idx = np.flatnonzero(in_one_tile)
    spans = _scanline_spans(
        shapes.keeping(~in_one_tile[shapes.shape_of_point]), north, south, pad
    )
    shape, row, first, last = np.hstack(
        [spans, [single_idx, north[single_idx], west[single_idx], west[single_idx]]]
    )
    first, last = np.clip([first, last], west[shape], east[shape])
    shape, row, first, last = _merged(shape, row, first, last).astype(np.int32)
    return to_list_array(
        to_struct_array(row=row, first=first, last=last), shapes.totals(shape)
    )


def _tile_range(low: np.ndarray, high: np.ndarray, pad: np.ndarray) -> np.ndarray:
    """Return the first and last tile index that an interval on one axis touches."""
    return np.array([np.ceil(low - pad) - 1, np.floor(high + pad)], int)


def _scanline_spans(
    shapes: GeometryBatch, north: np.ndarray, south: np.ndarray, pad: np.ndarray
) -> np.ndarray:
    """Rasterize shapes in tile coordinates into overlapping runs ``shape, row, first, last``.

    In each row, a shape covers the spans of its edges plus the spans where the row's north
    border passes through its interior.
    """
    edges = Edges.of(shapes)
    row_range = _tile_range(*edges.y_range, pad[edges.shape])
    first_row, last_row = np.clip(row_range, north[edges.shape], south[edges.shape])
    edge_idx = group_indices(last_row - first_row + 1)
    edges = edges[edge_idx]
    row = first_row[edge_idx] + positions_in_group(last_row - first_row + 1)
    top = row - pad[edges.shape]
    bottom = row + 1 + pad[edges.shape]

    slope = safe_divide(edges.x2 - edges.x1, edges.y2 - edges.y1)
    x_start = edges.x1 + (np.clip(edges.y1, top, bottom) - edges.y1) * slope
    x_end = edges.x2 + (np.clip(edges.y2, top, bottom) - edges.y2) * slope
    edge_spans = _tile_range(
        np.minimum(x_start, x_end), np.maximum(x_start, x_end), pad[edges.shape]
    )

    x_at_top = edges.x1 + (top - edges.y1) * slope
    crosses_top = (shapes.dimension[edges.shape] == AREA) & (
        (edges.y1 > top) != (edges.y2 > top)
    )
    order = np.lexsort((x_at_top, row, edges.shape))
    entries, exits = order[crosses_top[order]].reshape(-1, 2).T
    interior_spans = _tile_range(
        x_at_top[entries], x_at_top[exits], pad[edges.shape[entries]]
    )
    return np.hstack(
        [
            [edges.shape, row, *edge_spans],
            [edges.shape[entries], row[entries], *interior_spans],
        ]
    )


def _merged(
    shape: np.ndarray, row: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Sort runs and merge overlapping or adjacent ones by offsetting all rows onto a single axis."""
    offset = (shape * (row.max(initial=0) + 1) + row) * (last.max(initial=0) + 2)
    order = np.argsort(offset + first, kind="stable")
    running_max = np.maximum.accumulate((offset + last)[order])
    is_run_start = (offset + first)[order] > np.append(-2, running_max)[:-1] + 1
    start_idx = order[is_run_start]
    merged_last = running_max[np.roll(is_run_start, -1)] - offset[start_idx]
    return np.array([shape[start_idx], row[start_idx], first[start_idx], merged_last])
