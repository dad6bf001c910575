"""Count, rank and assign ids to features with duplicate geometries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roofmatch.operators.skew import skew_join, with_group_rank


def with_duplicate_counts(features: DataFrame) -> DataFrame:
    """Add ``n_copies``, the number of features with the same shape, and their ``first_id``."""
    aggregates = expr("count(*) AS n_copies"), expr("min(id) AS first_id")
    duplicate_groups = (
        features.groupBy("shape_id").agg(*aggregates).filter("n_copies > 1")
    )
    return skew_join(features, duplicate_groups, ["shape_id"], "left").withColumns(
        {
            "n_copies": expr("coalesce(n_copies, 1)"),
            "first_id": expr("coalesce(first_id, id)"),
        }
    )


def rank_duplicates(features: DataFrame) -> DataFrame:
    """Return ``shape_id, id, copy_no``, where ``copy_no`` ranks each shape's features by id."""
    ranked = with_group_rank(features.select("shape_id", "id"), ["shape_id"], ["id"])
    return ranked.selectExpr("shape_id", "id", "place AS copy_no")


def assign_stable_ids(features: DataFrame) -> DataFrame:
    """Return ``id, first_id, n_copies, copy_no`` and a ``feature_id`` that is stable across runs.

    ``feature_id`` combines the shape id with the feature's rank among duplicates of that shape.
    """
    feature_id = "lower(hex(shape_id)) || '-' || copy_no AS feature_id"
    ranked = with_duplicate_counts(rank_duplicates(features))
    return ranked.selectExpr("id", feature_id, "first_id", "n_copies", "copy_no")
