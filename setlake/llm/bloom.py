"""Blocked Bloom filters built and probed using only DataFrame operations.

A filter is a table of 4 KiB bitmaps. Each hash maps to one bitmap and three bits within it, so a probe
is a single broadcast join. A filter larger than ``max_bytes`` is folded down to fit, which raises the
false positive rate but never causes false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from setlake.llm.frames import materialize_to_scratch

MAX_FILTER_BYTES = 128 << 20

_BLOCK_BITS = 1 << 15
_BITS_SET_PER_HASH = 3
_BITS_ALLOCATED_PER_HASH = 24


@dataclass(frozen=True)
class BloomFilter:
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of_members(
        cls, df: DataFrame, hash_col: Column, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter containing the 64-bit ``hash_col`` value of every row."""
        n_blocks = _required_block_count(df.count())
        return cls._of_cells(
            _hash_to_cells(df, hash_col, n_blocks), n_blocks, max_bytes
        )

    @classmethod
    def of_repeats(
        cls, df: DataFrame, hash_col: Column, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter containing every ``hash_col`` value that occurs in more than one row.

        Each task builds a counting Bloom filter, and the counters are summed. A duplicate value increments
        each of its cells at least twice, so only those cells are kept. Only counters are shuffled, at most
        one per cell per task, regardless of how many rows share a value.
        """
        n_blocks = _required_block_count(df.count())
        counters = _hash_to_cells(df, hash_col, n_blocks).groupBy("cell").count()
        return cls._of_cells(counters.filter(col("count") > 1), n_blocks, max_bytes)

    @classmethod
    def _of_cells(cls, cells: DataFrame, n_blocks: int, max_bytes: int) -> BloomFilter:
        while n_blocks > 1 and n_blocks * _BLOCK_BITS > max_bytes * 8:
            n_blocks //= 2
        block_bits = cells.selectExpr(
            f"cell DIV {_BLOCK_BITS} % {n_blocks} AS block",
            f"cell % {_BLOCK_BITS} AS bit",
        )
        blocks = (
            block_bits.repartition("block")
            .groupBy("block")
            .agg(bitmap_construct_agg("bit").alias("bitmap"))
        )
        return cls(materialize_to_scratch(blocks), n_blocks)

    def probe(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Add a ``possible`` column, true for all members and a few false positives, without shuffling ``df``."""
        hash_value = col("probed")
        joined = df.withColumn("probed", hash_col).join(
            broadcast(self.blocks),
            pmod(hash_value, self.n_blocks) == col("block"),
            "left",
        )
        all_bits_set = reduce(
            and_,
            (_is_bit_set(col("bitmap"), bit) for bit in _bit_positions(hash_value)),
        )
        return joined.select(
            *df.columns, all_bits_set.eqNullSafe(True).alias("possible")
        )

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible members and definite non-members."""
        probed = self.probe(df, hash_col)
        return probed.filter("possible").drop("possible"), probed.filter(
            "NOT possible"
        ).drop("possible")


def _required_block_count(n_hashes: int) -> int:
    """Return the block count, rounded up to a power of two so that the filter can be folded in half."""
    return 1 << (n_hashes * _BITS_ALLOCATED_PER_HASH // _BLOCK_BITS).bit_length()


def _hash_to_cells(df: DataFrame, hash_col: Column, n_blocks: int) -> DataFrame:
    hash_value = col("value")
    block_offset = pmod(hash_value, n_blocks) * _BLOCK_BITS
    cells = array(*(block_offset + bit for bit in _bit_positions(hash_value)))
    return df.select(hash_col.alias("value")).select(explode(cells).alias("cell"))


def _bit_positions(hash_value: Column) -> list[Column]:
    """Return one bit position per section of a block, so that a single value never maps to the same cell twice."""
    section_bits = _BLOCK_BITS // _BITS_SET_PER_HASH
    return [
        pmod(xxhash64(hash_value, lit(i)), section_bits) + i * section_bits
        for i in range(_BITS_SET_PER_HASH)
    ]


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = substring(bitmap, shiftright(bit, 3).cast("int") + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
