"""Uniform random shuffle into evenly sized shards.

Each shard is split into segments small enough for one task to sort. A communication matrix gives
the number of rows each input partition sends to each segment; it follows the multivariate
hypergeometric distribution induced by a uniform permutation. Each partition permutes its rows and
distributes them according to its matrix row, then each segment permutes the rows it receives. The
matrix is never materialized: each task samples its own row by recursively bisecting the partition
range, using seeds shared by all tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from roofmatch.llm.columns import unique_column_name
from roofmatch.llm.tables import stage_table

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_ROW_INDEX_BITS = 33


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random ``shard`` and a ``slot`` within it, numbered consecutively from 0.

    Shard sizes differ by at most one. Assignment is independent of row values, so nulls, empty or
    long texts and duplicate rows each get their own slot, and identical texts are distributed like
    any others. With fewer rows than shards, the trailing shards are empty; with no rows, all are.
    Existing ``shard`` and ``slot`` columns are overwritten.

    The result is deterministic for a given seed and input partitioning. The input is materialized
    once so that retried tasks see their rows at the same positions.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    row_id_col, segment_col, assignment_col = (
        unique_column_name(df, name) for name in ("row_no", "segment", "address")
    )
    staged_df = stage_table(df.withColumn(row_id_col, monotonically_increasing_id()))
    # Collects only one count per partition.
    counts = dict(
        staged_df.groupBy(shiftright(row_id_col, _ROW_INDEX_BITS)).count().collect()
    )
    partition_sizes = np.array(
        [
            counts.get(partition_id, 0)
            for partition_id in range(max(counts, default=0) + 1)
        ]
    )
    segments_per_shard = math.ceil(len(partition_sizes) / n_shards)
    segment_sizes = np.stack(
        [
            _split_evenly(size, segments_per_shard)
            for size in _split_evenly(partition_sizes.sum(), n_shards)
        ]
    )

    matrix = CommunicationMatrix(partition_sizes, segment_sizes.ravel(), seed % 2**64)
    first_slots = segment_sizes.cumsum(axis=1) - segment_sizes
    segmented_df = (
        staged_df.withColumn(
            assignment_col, _assign_segment(col(row_id_col), matrix, first_slots)
        )
        .withColumn(segment_col, col(assignment_col)["segment"])
        .repartitionById(segment_sizes.size, segment_col)
    )
    window_spec = f"PARTITION BY {segment_col} ORDER BY xxhash64({seed}L, {row_id_col}), {row_id_col}"
    output_columns = {
        "shard": expr(f"int({segment_col} DIV {segments_per_shard})"),
        "slot": expr(
            f"{assignment_col}.first_slot + row_number() OVER ({window_spec}) - 1"
        ),
    }
    return segmented_df.withColumns(output_columns).drop(
        row_id_col, segment_col, assignment_col
    )


def write_shards(df: DataFrame, path: str, n_shards: int, seed: int = 0) -> None:
    """Shuffle the rows and write them to a new Parquet directory, partitioned by shard."""
    shuffled_df = shuffle_into_shards(df, n_shards, seed)
    shuffled_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


@dataclass(frozen=True)
class CommunicationMatrix:
    """A random matrix with row sums ``sent`` and column sums ``received``."""

    sent: np.ndarray
    received: np.ndarray
    seed: int

    def row(self, partition_id: int) -> np.ndarray:
        """Return the number of rows the partition sends to each segment."""
        start = 0
        end = len(self.sent)
        counts = self.received
        while end - start > 1:
            mid = (start + end) // 2
            rng = np.random.default_rng([self.seed, start, end])
            left_counts = _sample_hypergeometric(
                rng, counts, self.sent[start:mid].sum()
            )
            if partition_id < mid:
                end, counts = mid, left_counts
            else:
                start, counts = mid, counts - left_counts
        return counts

    def destinations(self, partition_id: int) -> np.ndarray:
        """Return the target segment of each row in the partition, after the local permutation."""
        segment_ids = np.repeat(
            np.arange(len(self.received), dtype=np.int32), self.row(partition_id)
        )
        return np.random.default_rng(
            [self.seed, partition_id, partition_id + 1]
        ).permutation(segment_ids)


def _split_evenly(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def _sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, n_draws: int
) -> np.ndarray:
    """Sample without replacement from a population of any size and return per-category counts.

    NumPy's built-in sampler is limited to a billion items. This takes a binomial sample of roughly
    the right size, then adds or removes the difference with further binomial draws. All items are
    treated symmetrically, so the distribution is exact.
    """
    sampled = np.zeros_like(population)
    while remaining := n_draws - sampled.sum():
        pool = population - sampled if remaining > 0 else sampled
        sampled += np.sign(remaining) * rng.binomial(pool, abs(remaining) / pool.sum())
    return sampled


def _assign_segment(
    row_id: Column, matrix: CommunicationMatrix, first_slots: np.ndarray
) -> Column:
    """Return a struct of each row's target segment and that segment's first slot."""

    @arrow_udf("segment int, first_slot bigint")
    def assign_segment_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_destinations = lru_cache(maxsize=2)(matrix.destinations)
        for row_ids in batches:
            partition_ids, row_indices = np.divmod(
                row_ids.to_numpy(), 1 << _ROW_INDEX_BITS
            )
            segment_ids = np.empty(len(row_indices), np.int32)
            for partition_id in np.unique(partition_ids).tolist():
                in_partition = partition_ids == partition_id
                segment_ids[in_partition] = get_destinations(partition_id)[
                    row_indices[in_partition]
                ]
            fields = {
                "segment": segment_ids,
                "first_slot": first_slots.ravel()[segment_ids],
            }
            yield pa.record_batch(fields).to_struct_array()

    return assign_segment_udf(row_id)
