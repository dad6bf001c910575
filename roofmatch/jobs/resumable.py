"""Long-running jobs that can resume after an interruption. Each step is one commit to a ``Store``.

A run resumes from the last commit and never modifies completed work. Output left by an interrupted
run is uncommitted, so it is invisible to readers. Each row records the ``attempt`` that wrote it.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from roofmatch.functions.grid import CELL_ZOOM
from roofmatch.operators.comparison import Comparison
from roofmatch.operators.cover import as_single_cell_features, explode_to_cells
from roofmatch.operators.pyramid import (
    MIN_ZOOM,
    build_parent_features,
    build_shape_features,
)
from roofmatch.operators.row_numbers import with_row_numbers
from roofmatch.operators.units import cluster_by_unit, list_units, cell_unit_columns
from roofmatch.sources import DETECTED, MAPPED
from roofmatch.storage.store import Change, Store


def compare_in_batches(
    store: Store, build_comparison: Callable[[], Comparison], waves: int = 16
) -> None:
    """Populate the store's 'rows' table with the per-cell comparison, one batch of units at a time.

    ``build_comparison`` is only called on the first run. Its features are replicated to every cell
    they cover and stored sorted by unit, so a batch reads only its own units and misses no match.
    """
    attempt = store.progress().get("attempt", 0) + 1
    if not store.has("features"):
        cell_features = explode_to_cells(build_comparison().features).withColumns(
            cell_unit_columns()
        )
        features = with_row_numbers(
            cluster_by_unit(as_single_cell_features(cell_features))
        )
        store.commit({"features": Change(features)}, attempt=attempt, finished_units=[])
    features = store.read("features")
    finished_units = store.progress()["finished_units"]
    units = list_units(features)
    pending_units = sorted(set(units) - set(finished_units))
    batch_size = math.ceil(len(units) / waves)
    while pending_units or not store.has("rows"):
        batch_units = pending_units[:batch_size]
        pending_units = pending_units[batch_size:]
        finished_units += batch_units
        batch_df = features.filter(col("unit").isin(batch_units))
        source_dfs = (
            batch_df.filter(f"source = '{source}'") for source in (DETECTED, MAPPED)
        )
        rows = (
            Comparison(*source_dfs)
            .rows()
            .drop("unit")
            .withColumn("attempt", lit(attempt))
        )
        store.commit(
            {"rows": Change(rows)}, attempt=attempt, finished_units=finished_units
        )


def build_pyramid_by_zoom(
    store: Store, get_rows: Callable[[], DataFrame] | None = None
) -> None:
    """Populate the store's 'tiles' table one zoom level at a time, each from the next higher zoom.

    ``get_rows`` returns the per-cell comparison. It is only required until zoom 12 is committed.
    """
    progress = store.progress()
    attempt = progress.get("attempt", 0) + 1
    for zoom in range(progress.get("lowest_zoom", CELL_ZOOM + 1) - 1, MIN_ZOOM - 1, -1):
        if zoom < CELL_ZOOM:
            level_df = build_parent_features(
                store.read("tiles").filter(f"zoom = {zoom + 1}")
            )
        elif get_rows is None:
            raise ValueError(f"{store.path} holds no finished zoom to go on from")
        else:
            level_df = build_shape_features(get_rows())
        level_df = level_df.withColumn("attempt", lit(attempt))
        store.commit({"tiles": Change(level_df)}, attempt=attempt, lowest_zoom=zoom)
