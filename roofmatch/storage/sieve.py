"""Bloom filter that drops non-matching rows before a shuffle when keys cannot be broadcast."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from roofmatch.storage import scratch

# Each key sets one bit per word of its block. These sizes give a 1 in 300 false positive rate.
_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 16


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter. False positives are possible, so follow it with an exact join.

    The filter size is capped, so the false positive rate rises above roughly ten million keys.
    """

    blocks: DataFrame
    may_hold: Column

    @classmethod
    def unless_few(
        cls, keys_df: DataFrame, key_column: str, n_keys: int
    ) -> Self | None:
        """Build a filter from staged integer keys, or return None if they can be broadcast."""
        if scratch.can_broadcast(n_keys):
            return None
        n_blocks = min(n_keys // _KEYS_PER_BLOCK, scratch.MAX_BROADCAST_KEYS) + 1
        key_hash = f"xxhash64(bigint({key_column}))"
        block_id = expr(
            f"shiftrightunsigned({key_hash}, {6 * _WORDS_PER_BLOCK}) % {n_blocks}"
        )
        masks = {
            f"word_{n}": f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
            for n in range(_WORDS_PER_BLOCK)
        }
        word_aggs = (expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
        blocks = (
            keys_df.select(key_column)
            .repartition(block_id)
            .groupBy(block_id.alias("block"))
            .agg(*word_aggs)
        )
        all_bits_set = expr(
            " AND ".join(f"({word} & {mask}) != 0" for word, mask in masks.items())
        )
        return cls(
            broadcast(scratch.stage(blocks)), (block_id == col("block")) & all_bits_set
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter, including false positives."""
        return df.join(self.blocks, self.may_hold, "left_semi")

    def held_back(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return df.join(self.blocks, self.may_hold, "left_anti")
