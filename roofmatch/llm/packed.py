"""Shuffle billions of small records by packing many into each row.

For a record of a few bytes, such as a hash and a document ID, a separate row costs several times
the payload size. Tasks instead emit one row per bucket, with one binary column per record field.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roofmatch.llm.blocks import TextBlock, group_start_mask

RECORDS_PER_BUCKET = 1_200_000
RECORDS_PER_FLUSH = 600_000


def choose_bucket_count(spark: SparkSession, n_records: float) -> int:
    """Choose enough buckets for each to fit in task memory, at least one per shuffle partition."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, math.ceil(n_records / RECORDS_PER_BUCKET))


def rebatch_records(
    batches: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Combine small columnar batches into batches large enough to pack efficiently."""
    buffer, n_records = [], 0
    for batch in batches:
        buffer.append(batch)
        n_records += len(batch[0])
        if n_records >= RECORDS_PER_FLUSH:
            fields = _concat_batches(buffer)
            buffer = []
            n_records = 0
            yield fields
    if n_records:
        yield _concat_batches(buffer)


@dataclass(frozen=True)
class PackedShuffle:
    """A shuffle of records with the given NumPy ``fields`` into ``n_buckets`` partitions."""

    fields: Mapping[str, type]
    n_buckets: int

    @property
    def schema(self) -> str:
        """The schema of the rows returned by ``pack``."""
        return ", ".join(["bucket int", *(f"{name} binary" for name in self.fields)])

    def pack(self, hashes: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
        """Pack records into one row per bucket, chosen by the upper 32 bits of each 64-bit hash."""
        buckets = ((hashes >> 32) * self.n_buckets >> 32).astype(
            np.min_scalar_type(self.n_buckets)
        )
        order = buckets.argsort(kind="stable")
        bucket_starts = np.flatnonzero(group_start_mask(buckets[order]))
        columns = {"bucket": buckets[order[bucket_starts]].astype(np.int32)}
        for (name, dtype), field in zip(self.fields.items(), values, strict=True):
            field = field.astype(dtype, copy=False)[order]
            offsets = np.append(bucket_starts, len(order)) * field.itemsize
            columns[name] = TextBlock(field.view(np.uint8), offsets).to_arrow()
        return pa.record_batch(columns)

    def reduce(
        self, packed_df: DataFrame, function: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Repartition by bucket and call ``function`` with each bucket's unpacked field arrays."""

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fields = _concat_batches(
                [
                    TextBlock.of(batch[name]).data.view(dtype)
                    for name, dtype in self.fields.items()
                ]
                for batch in batches
            )
            if fields:
                yield function(*fields)

        return packed_df.repartitionById(self.n_buckets, "bucket").mapInArrow(
            reduce_partition, schema
        )


def _concat_batches(batches: Iterable[Iterable[np.ndarray]]) -> list[np.ndarray]:
    return [np.concatenate(field) for field in zip(*batches)]
