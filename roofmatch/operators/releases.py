"""Select and compare footprint file releases. Each release is a full snapshot of its file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roofmatch.operators.cover import explode_to_cells
from roofmatch.operators.skew import skew_join
from roofmatch.operators.spatial_join import find_intersections
from roofmatch.storage.scratch import stage

RELEASE_KEY = ["file_name", "release_no"]


def get_latest_releases(updates: DataFrame) -> DataFrame:
    """Return the highest ``release_no`` for each ``file_name``, regardless of arrival order."""
    return updates.groupBy("file_name").agg(expr("max(release_no) AS release_no"))


def get_release_lines(updates: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the lines of the given releases, deduplicating repeated deliveries."""
    lines = updates.join(releases, RELEASE_KEY, "left_semi")
    return lines.select("line_id", "region_id", *RELEASE_KEY, "line").distinct()


def with_change_type(features: DataFrame) -> DataFrame:
    """Add ``change`` to footprints that have a ``file_name`` and a ``side`` ('old' or 'new').

    The value is 'unchanged' if the file's other side has the same shape, 'redrawn' if it only has an
    intersecting one, and otherwise 'removed' or 'added'. Unchanged shapes skip the intersection test.
    """
    scope_cols = ["file_name", "side"]
    join_keys = ["shape_id", *scope_cols]
    opposite_side = features.withColumn("side", expr("IF(side = 'old', 'new', 'old')"))
    changed = stage(
        features.join(opposite_side.select(*join_keys), join_keys, "left_anti")
    )
    redrawn = find_intersections(
        explode_to_cells(changed), explode_to_cells(opposite_side), scope_cols
    )
    redrawn_flags = (
        changed.selectExpr(*join_keys, "false AS is_redrawn")
        .unionByName(
            redrawn.selectExpr("a.shape_id", *scope_cols, "true AS is_redrawn")
        )
        .groupBy(*join_keys)
        .agg(expr("bool_or(is_redrawn) AS is_redrawn"))
    )
    change_type = """CASE WHEN is_redrawn IS NULL THEN 'unchanged' WHEN is_redrawn THEN 'redrawn'
        WHEN side = 'old' THEN 'removed' ELSE 'added' END"""
    flagged = skew_join(features, redrawn_flags, join_keys, "left")
    return flagged.selectExpr("* EXCEPT (is_redrawn)", f"{change_type} AS change")
