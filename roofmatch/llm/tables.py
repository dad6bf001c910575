"""Read corpus tables from a data directory and stage large intermediate tables."""

from pyspark.sql import DataFrame, SparkSession

from roofmatch.session import derive_session, rebind_to_session
from roofmatch.storage.scratch import new_scratch_path

# These settings reduce task memory and disk usage without affecting results.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all columns present in its Parquet files.

    ``documents`` has at least ``doc_id, text, lang, source``, ``labels`` has ``doc_id, toxic``
    and ``benchmark`` has ``item_id, text``.
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a session that caps Arrow batches at a few MB instead of 10,000 full texts."""
    return rebind_to_session(derive_session(df.sparkSession, _SMALL_BATCH_CONF), df)


def stage_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory and read it back.

    Unlike a checkpoint, the table compresses well and supports column pruning, and upstream shuffle
    files are removed from executor disks as soon as the write completes.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    write_session = derive_session(spark, _SMALL_BATCH_CONF | _SHUFFLE_CLEANUP_CONF)
    rebind_to_session(write_session, df).write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
