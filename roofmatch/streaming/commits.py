"""Commit micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from roofmatch.session import rebind_to_session
from roofmatch.storage.scratch import stage
from roofmatch.storage.store import Change, Store


def commit_batches(
    stream_df: DataFrame,
    store: Store,
    build_changes: Callable[[DataFrame], Mapping[str, Change]],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that atomically commits ``build_changes(batch_df)`` with the batch id.

    Spark may replay the last batch after a restart; the stored batch id makes the commit
    idempotent. The streaming checkpoint is kept in the store's directory.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Fully consume every batch, including replays, so that the streaming state is saved.
        # Use the store's session because adaptive execution is disabled for stateful streams.
        batch_df = rebind_to_session(store.spark, stage(batch_df))
        if batch_id > store.progress().get("batch_no", -1):
            store.commit(build_changes(batch_df), batch_no=batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{store.path}/stream")
