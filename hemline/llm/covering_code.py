"""A covering code for 64-bit words, whose codewords serve as join keys for similar words.

A word is split into 23-bit blocks, and an anchor consists of one binary Golay codeword per block.
The Golay code is perfect: every block lies within the covering radius, 3, of exactly one codeword.
Every word therefore has a unique nearest anchor, and two words at Hamming distance ``d`` are each
within the radius plus ``d`` of the other's nearest anchor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    greatest,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
)

COVERING_RADIUS = 3
MAX_BLOCKS = 3
# Up to this reach, the error pattern table has at most 390,656 rows regardless of the input.
MAX_REACH = 4

_BLOCK_BITS = 23
_CHECK_BITS = 11
# The generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def with_anchors(df: DataFrame, word_col: str, n_blocks: int, reach: int) -> DataFrame:
    """Replicate each row per ``anchor`` within the covering radius plus ``reach`` of ``word_col``.

    ``reach`` is a distance budget shared by all blocks, since each differing bit belongs to only
    one block. A reach of 0 gives only the nearest anchor. A reach of 2 replicates a row about 22,
    61 or 119 times for one, two or three blocks, across 2**12, 2**24 or about 2**35 anchors.
    """
    if not (1 <= n_blocks <= MAX_BLOCKS and 0 <= reach <= MAX_REACH):
        raise ValueError(
            f"anchors have 1 to {MAX_BLOCKS} blocks and a reach of 0 to {MAX_REACH}"
        )
    error_patterns = broadcast(_build_error_patterns(df.sparkSession, reach))
    anchored_df = df.withColumns({"anchor": lit(0).cast("long"), "reach": lit(reach)})
    for block_idx in range(n_blocks):
        block = shiftrightunsigned(word_col, block_idx * _BLOCK_BITS).bitwiseAND(
            (1 << _BLOCK_BITS) - 1
        )
        # A codeword is identified by its data bits, which sit above the check bits.
        codeword = shiftright(block.bitwiseXOR(col("error")), _CHECK_BITS)
        anchored_df = (
            anchored_df.withColumn("syndrome", _syndrome(block))
            .join(error_patterns, "syndrome")
            .filter("excess <= reach")
            .select(
                *df.columns,
                (shiftleft("anchor", _BLOCK_BITS - _CHECK_BITS) + codeword).alias(
                    "anchor"
                ),
                (col("reach") - col("excess")).alias("reach"),
            )
        )
    return anchored_df.drop("reach")


def _build_error_patterns(spark: SparkSession, reach: int) -> DataFrame:
    """Build a lookup table of every ``error`` pattern within reach, keyed by ``syndrome``.

    XORing a block with an error that has the same syndrome gives a codeword. ``excess`` is the
    amount by which the error's Hamming weight exceeds the covering radius.
    """
    error = col("id")
    excess = greatest(bit_count(error) - COVERING_RADIUS, lit(0))
    return (
        spark.range(1 << _BLOCK_BITS, numPartitions=1)
        .filter(excess <= reach)
        .select(
            _syndrome(error).alias("syndrome"),
            error.alias("error"),
            excess.alias("excess"),
        )
    )


def _syndrome(block: Column) -> Column:
    """Compute ``block`` modulo the generator polynomial, using one parity check per result bit."""
    remainders = [1]
    while len(remainders) < _BLOCK_BITS:
        shifted = remainders[-1] << 1
        remainders.append(
            shifted ^ _GENERATOR_POLYNOMIAL if shifted >> _CHECK_BITS else shifted
        )

    def compute_parity_bit(bit: int) -> Column:
        mask = sum(
            (remainder >> bit & 1) << pos for pos, remainder in enumerate(remainders)
        )
        return shiftleft(bit_count(block.bitwiseAND(mask)).bitwiseAND(1), bit)

    return sum(map(compute_parity_bit, range(_CHECK_BITS)))
