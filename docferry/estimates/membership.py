"""A distributed Bloom filter, stored as a table so that it scales beyond a single machine.

It is a split-block filter (Putze, Sanders and Singler, 2007): a key hashes to one block of eight
64-bit words and sets one bit in each. Building is an aggregation by block and probing is an equi-join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit, pmod, xxhash64

from docferry.runtime import write_parquet

_SCHEMA = "block_no bigint, words array<bigint>, block_count bigint"
_WORDS_PER_BLOCK = 8

# Uses under 3 bytes per key, with a false positive rate of about 1 in 5,000.
_KEYS_PER_BLOCK = 24


@dataclass(frozen=True)
class BloomFilter:
    """An approximate membership filter for string keys, with no false negatives."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, key_column: str, path: str) -> BloomFilter:
        """Build a filter from the key column and save it to a new path."""
        block_count = max(math.ceil(df.count() / _KEYS_PER_BLOCK), 1)
        words = array(
            *(
                expr(f"bit_or(shiftleft(1L, {_bit_sql(key_column, word_index)}))")
                for word_index in range(_WORDS_PER_BLOCK)
            )
        )
        blocks = df.groupBy(_block_index(key_column, block_count)).agg(
            words.alias("words")
        )
        blocks = blocks.withColumn("block_count", lit(block_count).cast("bigint"))
        return cls(write_parquet(blocks, path), block_count)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BloomFilter:
        blocks = spark.read.schema(_SCHEMA).parquet(path)
        first_row = blocks.select("block_count").first()
        return cls(blocks, first_row[0] if first_row else 1)

    def screen(self, df: DataFrame, key_column: str) -> DataFrame:
        """Add ``maybe_known``. Where it is false, the key is definitely not in the set."""
        all_bits_set = " AND ".join(
            f"getbit(words[{word_index}], {_bit_sql(key_column, word_index)}) = 1"
            for word_index in range(_WORDS_PER_BLOCK)
        )
        probes = df.select("*", _block_index(key_column, self.block_count)).join(
            self.blocks, "block_no", "left"
        )
        return probes.select(
            *df.columns, expr(f"({all_bits_set}) IS TRUE AS maybe_known")
        )


def _block_index(key_column: str, block_count: int) -> Column:
    return pmod(xxhash64(key_column), lit(block_count)).alias("block_no")


def _bit_sql(key_column: str, word_index: int) -> str:
    """Return SQL for the key's bit position in a word, using six bits of a hash independent of the block hash."""
    return f"int(shiftright(xxhash64('bits', `{key_column}`), {6 * word_index}) & 63)"
