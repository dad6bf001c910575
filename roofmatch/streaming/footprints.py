"""Streaming jobs that consume raw footprint lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from roofmatch.functions.grid import BIN_COLUMNS, CELL_COLUMNS, TILE_COLUMNS
from roofmatch.operators import pyramid, units
from roofmatch.operators.comparison import Comparison
from roofmatch.operators.cover import explode_to_cells
from roofmatch.operators.features import (
    validate_outlines,
    features_from_validated,
    stage_features,
    build_valid_features,
)
from roofmatch.sources.footprints import (
    as_outlines,
    parse_footprint_outlines,
    line_class,
    parse_lines,
)
from roofmatch.storage.scratch import stage
from roofmatch.storage.store import Change, Store
from roofmatch.streaming.commits import commit_batches


def ingest_footprints(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Append new valid lines to 'footprints', once per cell, and rejects to 'quarantine'.

    Rejected lines are labeled with their ``line_class``.
    """

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        validated = stage(validate_outlines(parse_lines(batch_df)))
        footprint_cells = explode_to_cells(
            features_from_validated(as_outlines(validated))
        )
        rejected = validated.filter("prepared IS NULL").withColumn(
            "line_class", line_class()
        )
        return {
            "footprints": Change(
                footprint_cells.hint("rebalance", *CELL_COLUMNS).sortWithinPartitions(
                    *CELL_COLUMNS
                )
            ),
            "quarantine": Change(rejected.drop("lonlat", "prepared").hint("rebalance")),
        }

    return commit_batches(lines.dropDuplicates(["line_id"]), store, build_changes)


def tag_footprints(
    lines: DataFrame, buildings: DataFrame, store: Store
) -> DataStreamWriter:
    """Append each new footprint to 'tagged' with its intersections and matches in ``buildings``.

    The first run stores the buildings sorted by spatial unit. Each batch reads only the units it
    covers and is compared only with buildings in the same cells.
    """
    if not store.has("buildings"):
        store.commit(
            {
                "buildings": Change(
                    units.with_unit(buildings), order=units.UNIT_SORT_COLUMNS
                )
            }
        )

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        footprints = stage_features(parse_footprint_outlines(batch_df))
        nearby_buildings = store.read("buildings").filter(
            units.build_unit_filter(explode_to_cells(footprints))
        )
        return {
            "tagged": Change(
                Comparison.around(footprints, nearby_buildings).tagged_footprints()
            )
        }

    return commit_batches(lines.dropDuplicates(["line_id"]), store, build_changes)


def track_dots(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert the footprint count and mean position for each zoom level and bin into 'dots'."""
    centroids = build_valid_features(parse_footprint_outlines(lines)).select("x", "y")
    dots = pyramid.merge_bins(
        pyramid.explode_to_coarser_bins(pyramid.assign_centroid_bins(centroids))
    )

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        return {"dots": Change(batch_df, [*TILE_COLUMNS, *BIN_COLUMNS])}

    return commit_batches(dots, store, build_changes, "update")
