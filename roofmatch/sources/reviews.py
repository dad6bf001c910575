"""Manual review verdicts for footprints and pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def get_latest_verdicts(
    reviews: DataFrame, key_columns: Sequence[str], verdict_column: str
) -> DataFrame:
    """Return the latest non-null verdict for each key as ``label``."""
    latest_verdict = expr(
        f"max_by({verdict_column}, struct(reviewed_at, review_id)) AS label"
    )
    return (
        reviews.filter(f"{verdict_column} IS NOT NULL")
        .groupBy(*key_columns)
        .agg(latest_verdict)
    )
