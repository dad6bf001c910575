"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu pe ra si tu ve zo"
) -> str:
    """Generate ``n_words`` random words of two to four syllables each."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(n_words)
    )


# Covers nulls, empty, blank and very long texts, special characters, ties and a duplicate row.
EDGE_CASE_ROWS = [
    (-7, None),
    (-6, ""),
    (-5, " \t\r\n\v\f"),
    (-4, "\0"),
    (-3, "Ünï çødé 日本語 😀 é ▁ <s> İ" * 4),
    (-2, generate_text(-2, 150_000)),
    (-1, "z" * 9000),
    (2**40, generate_text(-1, 30)),
    (2**40, generate_text(-1, 30)),
    (2**62, generate_text(-1, 30)),
    (None, generate_text(-1, 30)),
    (None, None),
]


def create_docs_df(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with up to three partitions.

    ``extra_columns`` are added as constants to test for column name collisions.
    """
    docs_df = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(
        3
    )
    return docs_df.withColumns({name: lit("clash") for name in extra_columns})


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))
