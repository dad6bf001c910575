"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from threading import Lock
from weakref import WeakSet

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from roofmatch.session import derive_session, run_together

# Broadcast threshold for key tables, in rows (a few tens of megabytes).
MAX_BROADCAST_KEYS = 500_000

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_folder_lock = Lock()
_staged_frames: WeakSet[DataFrame] = WeakSet()
_temporary_stages: ContextVar[list[DataFrame]] = ContextVar("temporary_stages")


@cache
def _get_local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="roofmatch-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which only local mode may omit."""
    sc = spark.sparkContext
    with _folder_lock:
        if checkpoint_dir := sc.getCheckpointDir():
            return checkpoint_dir
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_local_folder().name)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, ending in ``label``."""
    return f"{get_shared_folder(spark)}/{uuid.uuid4().hex}-{label}"


def stage(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that is reused across plan branches or loop iterations."""
    get_shared_folder(rows.sparkSession)
    staged_df = rows.checkpoint()
    _staged_frames.add(staged_df)
    _temporary_stages.get([]).append(staged_df)
    return staged_df


def is_staged(rows: DataFrame) -> bool:
    """Return whether the DataFrame came directly from ``stage`` and so has a stable row order."""
    return rows in _staged_frames


@contextmanager
def temporary_session(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield a session that cleans up its intermediate data, for jobs that write results to files.

    Shuffle files are deleted after each action. Checkpoints staged in the block are deleted on exit,
    so its DataFrames can't be used afterwards. Otherwise both would remain until garbage collection.
    """
    staged_dfs: list[DataFrame] = []
    token = _temporary_stages.set(staged_dfs)
    try:
        yield derive_session(spark, _SHUFFLE_CLEANUP_SETTINGS)
    finally:
        _temporary_stages.reset(token)
        for staged_df in staged_dfs:
            _remove_checkpoint(staged_df)


def _remove_checkpoint(staged_df: DataFrame) -> None:
    """Delete the checkpoint directory that ``stage`` created for this DataFrame."""
    spark = staged_df.sparkSession
    rdd = staged_df._jdf.queryExecution().logical().rdd()
    checkpoint_dir = spark._jvm.org.apache.hadoop.fs.Path(rdd.getCheckpointFile().get())
    checkpoint_dir.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        checkpoint_dir, True
    )


def stage_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return run_together(dfs[0].sparkSession, (partial(stage, df) for df in dfs))


def stage_and_count(rows: DataFrame, each: str = "1") -> tuple[DataFrame, int]:
    """Checkpoint and count rows in a single pass, weighting them by the SQL expression ``each``."""
    observation = Observation()
    staged_df = stage(
        rows.observe(observation, expr(f"coalesce(sum({each}), 0) AS total"))
    )
    return staged_df, observation.get["total"]


def can_broadcast(n_keys: int) -> bool:
    """Return whether a narrow table with ``n_keys`` rows is small enough to broadcast."""
    return n_keys <= MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame, max_row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if the known upper bound on its row count is small.

    Broadcasting lets a join scan the large table without shuffling it.
    """
    return keys.hint("broadcast") if can_broadcast(max_row_count) else keys


def stage_keys(keys: DataFrame) -> DataFrame:
    """Checkpoint and count a narrow table, then apply ``broadcast_if_small``."""
    return broadcast_if_small(*stage_and_count(keys))


def write_table(
    rows: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    """Overwrite a Parquet table with the rows and return a DataFrame that reads it back."""
    writer = rows.write.options(**options)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
