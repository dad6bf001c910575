"""Incremental updates to stored tables from map edits and new footprint releases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from roofmatch.functions.grid import TILE_COLUMNS
from roofmatch.jobs.stored_comparison import StoredComparison
from roofmatch.jobs.stored_footprints import StoredFootprints
from roofmatch.jobs.stored_map import StoredMap
from roofmatch.operators import history, releases
from roofmatch.operators.comparison import UNRESOLVED, Comparison
from roofmatch.operators.features import stage_features
from roofmatch.operators.history import MIN_STEP, MAX_STEP
from roofmatch.operators.pyramid import compute_tile_totals
from roofmatch.plans import inputs
from roofmatch.plans.compare import ROW_COLUMNS
from roofmatch.sources import BOTH, DETECTED, MAPPED
from roofmatch.sources.footprints import parse_footprint_outlines
from roofmatch.storage.scratch import new_scratch_path, stage_keys
from roofmatch.storage.store import Store

# An edit's UTC publication date in days since the Unix epoch, regardless of session time zone.
_PUBLICATION_DAY_SQL = "int(floor(unix_seconds(published_at) / 86400))"

# DuckDB reference query that the tests use to cross-check ``apply_map_changes``.
EDITED_ELEMENTS_SQL = """
WITH versions AS (
    SELECT *, true AS visible, true AS in_snapshot FROM map_elements
    UNION ALL BY NAME SELECT *, false AS in_snapshot FROM map_changes)
SELECT type, id, version, edited_at, uid, lat, lon, coalesce(cardinality(tags), 0)::INT AS n_tags,
    coalesce(len(nds), 0)::INT AS n_nds, coalesce(len(members), 0)::INT AS n_members
FROM versions
QUALIFY visible
    AND row_number() OVER (PARTITION BY type, id ORDER BY version DESC, in_snapshot DESC) = 1
"""


def apply_map_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the snapshot, merge the change feed into it and return the current elements."""
    stored = StoredMap(Store(spark, output or new_scratch_path(spark, "map")))
    stored.create(inputs.elements(spark, data_dir))
    stored.merge(inputs.edits(spark, data_dir))
    size_columns = (
        f"greatest(size({name}), 0) AS n_{name}" for name in ("tags", "nds", "members")
    )
    return stored.elements().selectExpr(
        "type", "id", "version", "edited_at", "uid", "lat", "lon", *size_columns
    )


def upsert_footprint_releases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the footprints, replace files that have a newer release and return the result."""
    stored = StoredFootprints(
        Store(spark, output or new_scratch_path(spark, "footprints"))
    )
    stored.create(inputs.lines(spark, data_dir))
    stored.merge(inputs.releases(spark, data_dir))
    return stored.footprints().selectExpr(
        "file_name", "id AS line_id", "region_id", "release_no", "geom.gtype", "area"
    )


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each updated file against its latest release.

    Footprints are classified as unchanged, modified, added or removed.
    """
    updates = inputs.releases(spark, data_dir)
    latest_releases = stage_keys(releases.get_latest_releases(updates))
    columns = ("line_id", "file_name", "line")
    old_lines = inputs.lines(spark, data_dir).join(
        latest_releases, "file_name", "left_semi"
    )
    lines = old_lines.selectExpr(*columns, "'old' AS side").unionByName(
        releases.get_release_lines(updates, latest_releases).selectExpr(
            *columns, "'new' AS side"
        )
    )
    changes = releases.with_change_type(stage_features(parse_footprint_outlines(lines)))
    return changes.selectExpr("side", "id AS line_id", "file_name", "change")


def refresh_diff_after_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the snapshot's comparison, recompute cells affected by edits and return all rows."""
    stored = StoredComparison(
        Store(spark, output or new_scratch_path(spark, "comparison"))
    )
    stored.create(inputs.lines(spark, data_dir), inputs.elements(spark, data_dir))
    stored.refresh(inputs.edits(spark, data_dir))
    return stored.rows().select(*ROW_COLUMNS, "x", "y")


def refresh_tiles_after_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the snapshot's tile pyramid, apply edits and return the tiles to replace or delete."""
    stored = StoredComparison(
        Store(spark, output or new_scratch_path(spark, "comparison"))
    )
    stored.create(
        inputs.lines(spark, data_dir), inputs.elements(spark, data_dir), with_tiles=True
    )
    stale_tiles = stored.refresh(inputs.edits(spark, data_dir))
    totals = compute_tile_totals(
        stored.tiles().join(stale_tiles, TILE_COLUMNS, "left_semi")
    )
    return (
        stale_tiles.join(totals, TILE_COLUMNS, "left")
        .fillna(0)
        .selectExpr(
            *TILE_COLUMNS,
            "IF(n_features = 0, 'delete', 'replace') AS action",
            "n_features",
            "weight",
        )
    )


def _load_label_intervals(spark: SparkSession, data_dir: str, step: str) -> DataFrame:
    elements = inputs.elements(spark, data_dir)
    edits = inputs.edits(spark, data_dir)
    outline_history = history.build_outline_history(
        history.build_element_history(elements, edits, step)
    )
    return history.compute_label_intervals(
        Comparison.of_outlines(
            inputs.load_detected_outlines(spark, data_dir), outline_history
        )
    )


def label_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return footprints and ways whose label after all edits differs from their snapshot label."""
    return (
        _load_label_intervals(spark, data_dir, step="0")
        .filter(f"since != {MIN_STEP} OR until != {MAX_STEP}")
        .groupBy("source", "id")
        .agg(
            expr(
                f"coalesce(max(IF(since = {MIN_STEP}, label, NULL)), 'absent') AS old_label"
            ),
            expr(
                f"coalesce(max(IF(until = {MAX_STEP}, label, NULL)), 'absent') AS new_label"
            ),
        )
        .filter("old_label != new_label")
    )


def daily_coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day label totals for each day on which edits were published."""
    labels = (DETECTED, MAPPED, BOTH, UNRESOLVED)
    label_deltas = _load_label_intervals(
        spark, data_dir, _PUBLICATION_DAY_SQL
    ).selectExpr("label", "stack(2, since, 1, until, -1) AS (step, change)")
    days = inputs.edits(spark, data_dir).selectExpr(f"{_PUBLICATION_DAY_SQL} AS step")
    daily_deltas = (
        label_deltas.unionByName(days, allowMissingColumns=True)
        .groupBy("step")
        .agg(
            *(
                expr(f"sum(IF(label = '{label}', change, 0))").alias(label)
                for label in labels
            )
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy("step")
    totals = daily_deltas.select(
        "step",
        *(F.sum(label).over(cumulative_window).alias(f"n_{label}") for label in labels),
    )
    return totals.filter(f"step NOT IN ({MIN_STEP}, {MAX_STEP})").selectExpr(
        "date_from_unix_date(step) AS day", "* EXCEPT (step)"
    )
