"""Range-based data skipping for key lookups in tables sorted by an integer key."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

from roofmatch.storage.scratch import broadcast_if_small, stage_and_count
from roofmatch.storage.sieve import BloomFilter

# Maximum number of ranges in a scan predicate. Ranges are built from blocks of the key space.
MAX_RANGES = 128
_MAX_BLOCKS = 100_000
_BLOCK_BITS = (12, 24, 36, 48)


@dataclass(frozen=True)
class KeyRanges:
    """The keys in an integer ``column`` and a range predicate that covers all of them.

    The predicate is pushed down to Parquet scans, which skip files and pages outside the ranges.
    Key sets too large to broadcast get a Bloom filter (``sieve``) to avoid shuffling the whole table.
    """

    values: DataFrame
    column: str
    in_ranges: Column
    sieve: BloomFilter | None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        """Build key ranges from a column of ``df``, evaluating ``df`` only once."""
        keys, n_keys = stage_and_count(df.select(column))
        for bits in _BLOCK_BITS:
            blocks = keys.dropna().groupBy(shiftright(column, bits))
            bounds = blocks.agg(F.min(column), F.max(column)).take(_MAX_BLOCKS + 1)
            if len(bounds) <= _MAX_BLOCKS:
                break
        ranges = _merge_closest_ranges(sorted(tuple(row[1:]) for row in bounds))
        bloom_filter = BloomFilter.unless_few(keys, column, n_keys)
        range_predicate = expr(_range_predicate_sql(column, ranges))
        return cls(
            broadcast_if_small(keys, n_keys), column, range_predicate, bloom_filter
        )

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match one of the keys (semi join)."""
        candidates = df.filter(self.in_ranges)
        candidates = self.sieve.passed(candidates) if self.sieve else candidates
        return candidates.join(self.values, self.column, "left_semi")

    def omit(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match none of the keys (anti join)."""
        if not self.sieve:
            return df.join(self.values, self.column, "left_anti")
        false_positives = self.sieve.passed(df).join(
            self.values, self.column, "left_anti"
        )
        return false_positives.unionByName(self.sieve.held_back(df))


def _merge_closest_ranges(bounds: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``MAX_RANGES``, preserving only the widest gaps."""
    gaps = [float(low - high) for (_, high), (low, _) in zip(bounds, bounds[1:])]
    widest_gap_indices = np.argsort(gaps)[::-1][: MAX_RANGES - 1]
    ends = [
        *sorted(i + 1 for i in widest_gap_indices if gaps[i] > 1 << _BLOCK_BITS[0]),
        len(bounds),
    ]
    return [
        (bounds[start][0], bounds[end - 1][1])
        for start, end in zip([0, *ends], ends)
        if end
    ]


def _range_predicate_sql(column: str, ranges: list[tuple[int, int]]) -> str:
    """Build the range predicate as a balanced tree so each row needs few comparisons."""
    if len(ranges) < 2:
        return (
            f"{column} BETWEEN {ranges[0][0]} AND {ranges[0][1]}" if ranges else "false"
        )
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    return f"""({column} <= {lower[-1][1]} AND {_range_predicate_sql(column, lower)}
        OR {column} >= {upper[0][0]} AND {_range_predicate_sql(column, upper)})"""
