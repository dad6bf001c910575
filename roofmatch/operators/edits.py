"""Resolve a batch of edits against the current versions of map elements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

ELEMENT_KEY = ["id", "type"]


def get_effective_edits(current: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the highest-version edit for each element, if it is newer than the current version.

    ``current`` has a ``visible`` column and keeps deleted elements as tombstones, so that replaying
    an old version can't restore them. It only needs to contain the edited ids and may have
    duplicate rows. The result has the same columns as ``current``.
    """
    value_columns = ", ".join(
        name for name in current.columns if name not in ELEMENT_KEY
    )
    latest_edits = edits.groupBy(*ELEMENT_KEY).agg(
        expr(f"max_by(struct({value_columns}), version) AS row")
    )
    current_versions = current.groupBy(*ELEMENT_KEY).agg(
        expr("max(version) AS known_version")
    )
    return (
        latest_edits.select(*ELEMENT_KEY, "row.*")
        .join(current_versions, ELEMENT_KEY, "left")
        .filter("known_version IS NULL OR version > known_version")
        .select(*current.columns)
    )
