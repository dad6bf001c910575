"""Build the tile pyramid: full geometries at zoom 12, one weighted dot per bin at lower zooms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright

from roofmatch.functions import geometry, grid
from roofmatch.functions.grid import BIN_COLUMNS, CELL_ZOOM, TILE_COLUMNS, TILE_BINS
from roofmatch.sources import BOTH
from roofmatch.storage.scratch import stage

MIN_ZOOM = 4

_BIN_TO_TILE_COLUMNS = {"bin_x": "tile_col", "bin_y": "tile_row"}


def with_tile_columns(df: DataFrame) -> DataFrame:
    """Add the ``TILE_COLUMNS`` for each row's cell."""
    tile_exprs = f"{CELL_ZOOM} AS zoom", "cell_col AS tile_col", "cell_row AS tile_row"
    return df.selectExpr("*", *tile_exprs)


def _ancestor_tile_columns(levels: str) -> dict[str, Column]:
    indexes = {
        name: expr(f"shiftright({name}, {levels})") for name in ("tile_col", "tile_row")
    }
    return {"zoom": expr(f"zoom - {levels}"), **indexes}


def explode_to_ancestor_tiles(tiles: DataFrame, min_zoom: int = MIN_ZOOM) -> DataFrame:
    """Explode each row to its tile and every ancestor down to ``min_zoom``, adding ``levels_up``."""
    exploded = tiles.selectExpr(
        "*", f"explode(sequence(0, zoom - {min_zoom})) AS levels_up"
    )
    return exploded.withColumns(_ancestor_tile_columns("levels_up"))


def assign_centroid_bins(features: DataFrame) -> DataFrame:
    """Assign each feature a ``weight`` of 1 and the zoom 11 tile and bin of its centroid."""
    tiled = features.withColumns(grid.point_to_tile(CELL_ZOOM - 1))
    binned = tiled.withColumns(grid.point_to_bin())
    # Points on the upper bound of the world extent belong to the last tile, so clamp to its last bin.
    clamped = {
        name: expr(f"least(greatest({name}, 0), {TILE_BINS - 1})")
        for name in BIN_COLUMNS
    }
    return binned.withColumns({**clamped, "weight": lit(1)})


def assign_parent_bins(tile_features: DataFrame) -> DataFrame:
    """Assign each tile feature to its parent tile and the bin there that contains its centroid."""
    return tile_features.withColumns(_ancestor_tile_columns("1")).withColumns(
        grid.point_to_bin()
    )


def explode_to_coarser_bins(binned: DataFrame, min_zoom: int = MIN_ZOOM) -> DataFrame:
    """Explode each row to its own bin and the enclosing bin at every zoom down to ``min_zoom``."""
    axes = _BIN_TO_TILE_COLUMNS.items()
    global_bins = {name: expr(f"{tile} * {TILE_BINS} + {name}") for name, tile in axes}
    local_bins = {
        name: expr(f"shiftright({name}, levels_up) - {tile} * {TILE_BINS}")
        for name, tile in axes
    }
    return explode_to_ancestor_tiles(
        binned.withColumns(global_bins), min_zoom
    ).withColumns(local_bins)


def weighted_centroid() -> list[Column]:
    """Return aggregate expressions for the total ``weight`` and the weighted mean ``x, y``."""
    means = (expr(f"sum({axis} * weight) / sum(weight) AS {axis}") for axis in "xy")
    return [expr("sum(weight) AS weight"), *means]


def merge_bins(binned: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate weighted points into one dot per bin and ``group_cols``."""
    return binned.groupBy(*TILE_COLUMNS, *BIN_COLUMNS, *group_cols).agg(
        *weighted_centroid()
    )


def aggregate_dots(binned: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Apply ``merge_bins`` at every zoom from the input zoom down to ``MIN_ZOOM``.

    Bins nest, so two shuffles cover any number of zooms: one aggregates the finest bins, and one
    repartitions by the bin at the lowest zoom, which contains a bounded number of finer bins.
    """
    coarsest = {
        f"coarsest_{name}": expr(
            f"shiftright({tile} * {TILE_BINS} + {name}, zoom - {MIN_ZOOM})"
        )
        for name, tile in _BIN_TO_TILE_COLUMNS.items()
    }
    finest = merge_bins(binned, group_cols).withColumns(coarsest).repartition(*coarsest)
    return merge_bins(explode_to_coarser_bins(finest), [*group_cols, *coarsest]).drop(
        *coarsest
    )


def build_shape_features(cell_rows: DataFrame) -> DataFrame:
    """Convert per-cell rows to zoom 12 tile features with their full geometry and weight 1."""
    attributes = (
        "source || '/' || id AS feature",
        f"source = '{BOTH}' AS has_osm",
        "1L AS weight",
    )
    return with_tile_columns(cell_rows).selectExpr(
        *TILE_COLUMNS, *attributes, "x", "y", "geom"
    )


def build_dot_features(dots: DataFrame) -> DataFrame:
    """Convert aggregated dots of matched buildings to tile features."""
    attributes = "bin_x || '/' || bin_y AS feature", "true AS has_osm", "weight"
    return dots.selectExpr(*TILE_COLUMNS, *attributes, "x", "y").withColumn(
        "geom", geometry.make_point()
    )


def build_overview_features(features: DataFrame) -> DataFrame:
    """Aggregate the matched features into dot features for all of their ancestor tiles."""
    return build_dot_features(
        aggregate_dots(assign_parent_bins(features.filter("has_osm")))
    )


def build_parent_features(features: DataFrame) -> DataFrame:
    """Aggregate the matched features into dot features for their parent tiles."""
    return build_dot_features(
        merge_bins(assign_parent_bins(features.filter("has_osm")))
    )


def build_pyramid(cell_rows: DataFrame) -> DataFrame:
    """Build tile features for all zooms from per-cell rows, evaluating the input only once."""
    shapes = stage(build_shape_features(cell_rows))
    return shapes.unionByName(build_overview_features(shapes))


def stage_pyramid(cell_rows: DataFrame) -> DataFrame:
    """Like ``build_pyramid``, but also stage the dots, for results that are read several times."""
    shapes = stage(build_shape_features(cell_rows))
    return shapes.unionByName(stage(build_overview_features(shapes)))


def to_tile_coordinates(features: DataFrame, max_zoom: int = CELL_ZOOM) -> DataFrame:
    """Convert tile features to unclipped integer tile coordinates with map styling attributes."""
    weight = expr(f"IF(zoom < {max_zoom}, weight, NULL)")
    snapped = features.withColumns(
        {"geom": grid.to_tile_units("geom"), "weight": weight}
    )
    return snapped.withColumnsRenamed({"geom": "units", "has_osm": "hasOsm"})


def compute_tile_totals(features: DataFrame) -> DataFrame:
    """Compute ``n_features``, total ``weight`` and ``matched_weight`` for each tile."""
    return features.groupBy(*TILE_COLUMNS).agg(
        expr("count(*) AS n_features"),
        expr("sum(weight) AS weight"),
        expr("sum(IF(has_osm, weight, 0)) AS matched_weight"),
    )


def build_quadtree_leaves(
    features: DataFrame, capacity: int, max_zoom: int
) -> DataFrame:
    """Return the leaves of a quadtree over centroids, with ``n_features`` and total ``area``.

    A tile that exceeds ``capacity`` is split, except at ``max_zoom``. All zooms are counted in one
    aggregation: a tile is a leaf if it is within capacity and its parent is not.
    """
    tile_counts = (
        explode_to_ancestor_tiles(features.withColumns(grid.point_to_tile(max_zoom)))
        .groupBy(*TILE_COLUMNS)
        .agg(expr("count(*) AS n_features"), expr("sum(area) AS area"))
    )
    sibling_window = Window.partitionBy(
        "zoom", shiftright("tile_col", 1), shiftright("tile_row", 1)
    )
    return (
        tile_counts.withColumn("n_in_parent", F.sum("n_features").over(sibling_window))
        .filter(f"zoom = {MIN_ZOOM} OR n_in_parent > {capacity}")
        .filter(f"zoom = {max_zoom} OR n_features <= {capacity}")
        .drop("n_in_parent")
    )
