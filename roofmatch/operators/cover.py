"""Explode features to the tiles that their geometry intersects."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from roofmatch.functions import grid
from roofmatch.functions.grid import CELL_COLUMNS, CELL_ZOOM
from roofmatch.functions.tile_runs import tile_runs


def explode_to_cells(features: DataFrame) -> DataFrame:
    """Return one row per feature and covered grid cell, adding ``cell_col, cell_row``."""
    return _explode_runs(features, "cells", *CELL_COLUMNS)


def as_single_cell_features(exploded: DataFrame) -> DataFrame:
    """Convert ``explode_to_cells`` rows back to features whose ``cells`` list only that cell."""
    single_cell_runs = expr(
        "array(struct(cell_row AS row, cell_col AS first, cell_col AS last))"
    )
    return exploded.withColumn("cells", single_cell_runs).drop(*CELL_COLUMNS)


def restrict_to_cells(features: DataFrame, cells: DataFrame) -> DataFrame:
    """Return single-cell features for the given cells, so they are compared only in those cells."""
    return as_single_cell_features(
        explode_to_cells(features).join(cells, CELL_COLUMNS, "left_semi")
    )


def explode_to_tiles(features: DataFrame, margin: float = 0.0) -> DataFrame:
    """Return one row per feature and covered tile at its ``zoom``, adding ``tile_col, tile_row``.

    Tiles within ``margin`` metres on both axes are included too. Only the few features whose
    bounding box crosses a tile boundary are rasterised edge by edge.
    """
    tile_range = grid.bbox_to_tile_range("zoom", margin)
    with_tile_range = features.withColumns(tile_range)
    in_one_tile = "first_col = last_col AND first_row = last_row"
    single_tile_runs = expr(
        "array(struct(first_row AS row, first_col AS first, last_col AS last))"
    )
    single_tile = with_tile_range.filter(in_one_tile).withColumn(
        "runs", single_tile_runs
    )
    multi_tile_runs = tile_runs("geom", "zoom", margin)
    multi_tile = with_tile_range.filter(f"NOT ({in_one_tile})").withColumn(
        "runs", multi_tile_runs
    )
    return _explode_runs(
        single_tile.unionByName(multi_tile).drop(*tile_range),
        "runs",
        "tile_col",
        "tile_row",
    )


def explode_to_nearby_cells(features: DataFrame, margin: float) -> DataFrame:
    """Return one row per feature and grid cell within ``margin`` metres of it on both axes."""
    tiles = explode_to_tiles(features.withColumn("zoom", lit(CELL_ZOOM)), margin).drop(
        "zoom"
    )
    return tiles.withColumnsRenamed({"tile_col": "cell_col", "tile_row": "cell_row"})


def _explode_runs(
    features: DataFrame, runs_column: str, col_alias: str, row_alias: str
) -> DataFrame:
    return features.selectExpr(
        f"* EXCEPT ({runs_column})", f"explode({runs_column}) AS run"
    ).selectExpr(
        "* EXCEPT (run)",
        f"explode(sequence(run.first, run.last)) AS {col_alias}",
        f"run.row AS {row_alias}",
    )
