"""Read the input tables of a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "line_id bigint, file_name string, region_id bigint, line string"
_ELEMENTS_SCHEMA = """id bigint, type string, tags map<string, string>,
    lat decimal(9, 7), lon decimal(10, 7), nds array<struct<ref: bigint>>,
    members array<struct<type: string, ref: bigint, role: string>>,
    changeset bigint, edited_at timestamp, uid bigint, user_name string, version bigint"""
_REVIEWS_SCHEMA = "review_id bigint, line_id bigint, reviewed_at timestamp"

_TASKS_PER_SPLIT = 4

SCHEMAS = {
    "footprint_lines": _LINES_SCHEMA,
    "footprint_updates": f"{_LINES_SCHEMA}, release_no int, received_at timestamp",
    "footprint_archives": "file_name string, content binary",
    "map_elements": _ELEMENTS_SCHEMA,
    "map_changes": f"{_ELEMENTS_SCHEMA}, visible boolean, published_at timestamp",
    "pair_reviews": f"{_REVIEWS_SCHEMA}, way_id bigint, same_building boolean",
    "footprint_reviews": f"{_REVIEWS_SCHEMA}, is_building boolean",
    "source_regions": (
        "region_id bigint, region_name string, west double, south double, east double, north double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_if_needed(
    df: DataFrame, partition_key: str, even_splits: bool = False
) -> DataFrame:
    """Repartition a scan with too few splits to use all cores; return larger scans unchanged.

    Set ``even_splits`` for text input, where one split per core is enough. Parquet splits may be empty.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.select().rdd.getNumPartitions()
    if not 0 < n_splits <= n_cores or (even_splits and n_splits == n_cores):
        return df
    return df.repartition(min(n_cores, _TASKS_PER_SPLIT * n_splits), partition_key)
