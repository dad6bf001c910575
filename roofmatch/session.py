"""SparkSession configuration and helpers for the jobs."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings improve performance and reliability; they do not affect job results.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints. Long-running streams depend on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One comparison generates more classes than the default codegen cache can retain for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state retains every id indefinitely and would not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended ``SETTINGS``, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def derive_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a session based on ``spark`` with SQL config overrides, without modifying ``spark``."""
    if all(spark.conf.get(key) == value for key, value in settings.items()):
        return spark
    derived = spark.newSession()
    initial_conf = derived.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if initial_conf.get(key) != value and derived.conf.isModifiable(key):
            derived.conf.set(key, value)
    _set_active_session(spark)
    return derived


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session in this application to use ``spark``'s settings."""
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_together[T](spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    context = copy_context()

    def run_action(action: Callable[[], T]) -> T:
        _set_active_session(spark)
        return context.copy().run(action)

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
        return [future.result() for future in futures]


def _set_active_session(spark: SparkSession) -> None:
    """Set the current thread's active JVM session so that it uses ``spark``'s settings."""
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
