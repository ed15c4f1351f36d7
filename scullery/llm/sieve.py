"""Prune non-matching rows with a Bloom filter before a join's shuffle. Uses built-in Spark functions only."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scullery.llm.frames import MAX_BROADCAST_BYTES, settle, get_unused_column_name

_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 16
# Size of one block in a broadcast hash table: its words, its index and the hash table overhead.
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK + 32

MAX_BLOCKS = MAX_BROADCAST_BYTES // _BLOCK_BYTES


@dataclass(frozen=True)
class Sieve:
    """A split-block Bloom filter stored as a DataFrame. Each key sets one bit in each word of one block.

    The filter is capped at ``MAX_BLOCKS`` rows, so it can be broadcast regardless of the key count.
    There are no false negatives, even for null keys. The false positive rate is about 1% at
    18 million keys and rises beyond that, which adds work but does not change the downstream join's result.
    """

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, rows: DataFrame, key: Column, n_keys: int) -> "Sieve":
        """Build a Bloom filter from the keys in ``rows``, sized for about ``n_keys`` distinct keys."""
        n_blocks = min(MAX_BLOCKS, max(1, math.ceil(n_keys / _KEYS_PER_BLOCK)))
        words = (
            F.bit_or(mask).alias(f"word_{index}")
            for index, mask in enumerate(_bit_masks(key))
        )
        return cls(
            settle(
                rows.groupBy(_block_index(key, n_blocks).alias("block")).agg(*words),
                "sieve",
            ),
            n_blocks,
        )

    def passing(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return rows whose key may be in the filter. ``key`` must have the same type as the filter's keys."""
        return self._join(rows, key, "left_semi")

    def stopped(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return self._join(rows, key, "left_anti")

    def marked(self, rows: DataFrame, key: Column, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row's key may be in the filter."""
        joined = self._join(rows, key, "left")
        block_col, *word_cols = joined.columns[len(rows.columns) :]
        return joined.withColumn(name, F.isnotnull(block_col)).drop(
            *{block_col, *word_cols} - {name}
        )

    def _join(self, rows: DataFrame, key: Column, how: str) -> DataFrame:
        block_col, *word_cols = (
            get_unused_column_name(rows, name) for name in self.blocks.columns
        )
        bit_checks = (
            F.col(word_col).bitwiseAND(mask) != 0
            for word_col, mask in zip(word_cols, _bit_masks(key))
        )
        join_conditions = [
            F.col(block_col) == _block_index(key, self.n_blocks),
            *bit_checks,
        ]
        return rows.join(
            F.broadcast(self.blocks.toDF(block_col, *word_cols)), join_conditions, how
        )


def _block_index(key: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(0)), F.lit(n_blocks))


def _bit_masks(key: Column) -> list[Column]:
    positions = (
        F.shiftright(F.xxhash64(key), 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
