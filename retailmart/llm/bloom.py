"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) using only DataFrame functions.

All eight bits of a key fall in one 256-bit block, so a probe is a single lookup.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm.frames import store

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``n_blocks`` blocks. ``blocks`` holds one row per non-empty block."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, df: DataFrame, key: str, bits_per_key: int = 16, max_blocks: int = 2**21
    ) -> BlockedBloomFilter:
        """Build a filter on ``key``. The false positive rate is about 1/800 at 16 bits per key.

        ``max_blocks`` caps the broadcast size, by default at 64 MB of bits. Exceeding that
        capacity only raises the false positive rate.
        """
        required_blocks = df.count() * bits_per_key // (64 * len(_WORD_COLUMNS)) + 1
        n_blocks = min(required_blocks, max_blocks)
        words = (F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items())
        return cls(
            store(df.groupBy(_block_index(key, n_blocks).alias("block")).agg(*words)),
            n_blocks,
        )

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add ``output_col``, which is false only if the row's ``key`` is not in the filter."""
        join_condition = _block_index(key, self.n_blocks) == F.col("block")
        mask_checks = (
            F.col(word).bitwiseAND(mask) == mask
            for word, mask in _bit_masks(key).items()
        )
        might_contain = F.coalesce(
            reduce(and_, mask_checks, F.col(key).isNotNull()), F.lit(False)
        )
        joined = df.join(F.broadcast(self.blocks), join_condition, "left")
        return joined.select(*df.columns, might_contain.alias(output_col))


def _block_index(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _bit_masks(key: str) -> dict[str, Column]:
    """Return a two-bit mask per block word. Six bits of a second hash select each position."""
    bit_hash = F.xxhash64(F.lit("bits"), key)

    def single_bit_mask(index: int) -> Column:
        position = F.shiftrightunsigned(bit_hash, 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return {
        word: single_bit_mask(2 * n).bitwiseOR(single_bit_mask(2 * n + 1))
        for n, word in enumerate(_WORD_COLUMNS)
    }
