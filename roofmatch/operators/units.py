"""Cluster stored features by unit (a large tile) to enable data skipping on read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from roofmatch.functions import grid
from roofmatch.functions.grid import CELL_COLUMNS, CELL_ZOOM

# A unit is a tile at this zoom. There are at most 4,096, so they are always safe to collect.
UNIT_ZOOM = 6
# Sentinel value for a feature that spans more than one unit.
MULTIPLE_UNITS = -1
# Sort order for stored feature tables that are looked up by location and by id.
UNIT_SORT_COLUMNS = ("unit", "id")


def _unit_id_sql(col: str, row: str) -> str:
    return f"shiftleft({col}, {UNIT_ZOOM}) + {row}"


def cell_unit_columns() -> dict[str, Column]:
    """Return ``unit_col, unit_row`` and the id ``unit`` of the unit containing the row's cell."""
    col, row = (f"shiftright({name}, {CELL_ZOOM - UNIT_ZOOM})" for name in CELL_COLUMNS)
    return {
        "unit_col": expr(col),
        "unit_row": expr(row),
        "unit": expr(_unit_id_sql(col, row)),
    }


def with_unit(features: DataFrame) -> DataFrame:
    """Add the ``unit`` that contains each feature, or ``MULTIPLE_UNITS`` if it spans several."""
    tile_range = grid.bbox_to_tile_range(UNIT_ZOOM)
    unit = expr(f"""IF(first_col = last_col AND first_row = last_row,
        {_unit_id_sql("first_col", "first_row")}, {MULTIPLE_UNITS})""")
    return features.withColumns(tile_range).withColumn("unit", unit).drop(*tile_range)


def cluster_by_unit(df: DataFrame) -> DataFrame:
    """Sort within partitions so that each output file is ordered by ``unit``, without a shuffle."""
    return df.sortWithinPartitions("unit")


def list_units(df: DataFrame) -> list[int]:
    """Collect the distinct ``unit`` values in ascending order."""
    return sorted(row.unit for row in df.select("unit").distinct().collect())


def build_unit_filter(cells: DataFrame) -> Column:
    """Build a ``unit`` predicate for features covering the cells that is pushed down to Parquet."""
    unit_ids = [MULTIPLE_UNITS, *list_units(cells.withColumns(cell_unit_columns()))]
    return expr(f"unit IN ({', '.join(map(str, unit_ids))})")
