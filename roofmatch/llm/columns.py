"""Helpers for adding columns to DataFrames with arbitrary existing column names."""

from pyspark.sql import Column, DataFrame


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    temp_column = unique_column_name(df, "fields")
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: df[temp_column][field] for field in fields}).drop(
        temp_column
    )
