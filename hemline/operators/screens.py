"""A Bloom filter on a lookup's join keys, used to shuffle only the rows that may match.

Spark injects runtime Bloom filters only where unmatched rows can be dropped, which excludes left
and anti joins. This split block Bloom filter is a small table with eight words per block. Each key
sets one bit in every word of one block, so the filter is built with an aggregation and probed with
a broadcast join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from hemline.operators.relational import estimated_bytes, lookup_join, union_all
from hemline.sources.workspace import materialize

MAX_SCREEN_BYTES = 64 << 20

_WORDS = 8
_BLOCK_BITS = 64 * _WORDS
# These sizes give false positive rates of about 0.5% and 20%, respectively.
_BITS_PER_KEY, _LEAST_BITS_PER_KEY = 12, 5


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter on ``key``: few false positives, no false negatives, and nulls never match."""

    key: str
    n_blocks: int
    blocks: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeyBloomFilter | None:
        """Build a filter on ``key``, or return None if the keys don't fit ``MAX_SCREEN_BYTES``."""
        keys = rows.select(key).dropna()
        (n_keys,) = keys.agg(approx_count_distinct(key)).first()
        n_bits = min(n_keys * _BITS_PER_KEY, 8 * MAX_SCREEN_BYTES)
        if n_bits < n_keys * _LEAST_BITS_PER_KEY:
            return None
        n_blocks = max(n_bits // _BLOCK_BITS, 1)
        words = (
            expr(f"bit_or({_bit_mask_sql(word)}) AS _word_{word}")
            for word in range(_WORDS)
        )
        blocks = _with_block_and_bits(keys, key, n_blocks).groupBy("_block").agg(*words)
        return cls(key, n_blocks, materialize(blocks))

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` marking rows that pass the filter, without a shuffle."""
        all_bits_set = " AND ".join(
            f"_word_{word} & {_bit_mask_sql(word)} != 0" for word in range(_WORDS)
        )
        might_match = col(self.key).isNotNull() & expr(
            f"coalesce({all_bits_set}, false)"
        )
        hashed = _with_block_and_bits(rows, self.key, self.n_blocks)
        probed = hashed.join(broadcast(self.blocks), "_block", "left")
        return probed.select(*rows.columns, might_match.alias(name))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches, without a shuffle."""
        probed = self.mark(rows, "_passes")
        might_match = col("_passes")
        return probed.filter(might_match).select(rows.columns), probed.filter(
            ~might_match
        ).select(rows.columns)

    def left_join(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        """Run a prefiltered ``lookup_join`` against the lookup this filter was built from.

        ``rows`` is evaluated twice to avoid a full shuffle, so it should be little more than a scan.
        """
        candidates, unmatched = self.split(rows)
        return union_all([lookup_join(candidates, lookup, self.key), unmatched])


def flag_possible_matches(
    rows: DataFrame, lookup: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column ``name`` marking keys found in ``lookup``, allowing false positives.

    Falls back to a shuffle join if there are too many keys for a Bloom filter.
    """
    if bloom_filter := KeyBloomFilter.of(lookup, key):
        return bloom_filter.mark(rows, name)
    lookup_keys = lookup.select(key).distinct().withColumn(name, lit(True))
    return lookup_join(rows, lookup_keys, key).fillna({name: False})


def exceeds_broadcast_threshold(lookup: DataFrame) -> bool:
    """Check whether Spark estimates ``lookup`` as too large to broadcast and would shuffle it."""
    sql_conf = lookup.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(lookup) > sql_conf.autoBroadcastJoinThreshold()


def _with_block_and_bits(rows: DataFrame, key: str, n_blocks: int) -> DataFrame:
    key_hash = xxhash64(key)
    return rows.withColumns(
        {"_block": pmod(key_hash, lit(n_blocks)), "_bits": xxhash64(key_hash)}
    )


def _bit_mask_sql(word: int) -> str:
    return f"shiftleft(1L, int(shiftright(_bits, {6 * word}) & 63))"
