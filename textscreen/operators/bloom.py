"""A Bloom filter of blocklist keys in small blocks, built and probed with native expressions.

All bits of a key lie in one block of eight 64-bit words, one bit in each word. So the filter is
an ordinary table with a row for each block: keys are combined into it before they are shuffled,
and a message needs only the row of its own block, which it finds by a join. Neither a task nor
the driver ever holds the whole filter, however long the blocklist; a small one is broadcast.

The number of blocks follows from the number of keys. At 12 bits for each key about 1 % of other
keys are reported as present, and none of the filter's own keys is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscreen.operators.sizing import NARROW_ROWS, broadcast_if_bounded

CAPACITY = 1000  # keys that the smallest filter is made for
BITS_PER_KEY = 12
WORDS = 8
_BIT_SALT = "bloom-bits"


def _masks(key: Column) -> list[Column]:
    """The key's bit in each word of its block: six bits of a hash say which."""
    hashed = F.xxhash64(key, F.lit(_BIT_SALT))
    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, F.shiftrightunsigned(hashed, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(WORDS)]


def _block(key: Column, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), num_blocks)


def bloom_filter(keys: DataFrame, key_col: str = "key", capacity: int = CAPACITY, bits_per_key: int = BITS_PER_KEY) -> DataFrame:
    """``block, words, num_blocks`` for every block that holds a key; ``keys`` must be distinct."""
    bits = F.greatest(F.count(F.lit(1)), F.lit(capacity)) * bits_per_key
    num_blocks = keys.select(F.ceil(bits / (64 * WORDS)).alias("n")).scalar()
    placed = keys.select(F.col(key_col).alias("key"), num_blocks.alias("num_blocks"))
    masks = [mask.alias(f"w{i}") for i, mask in enumerate(_masks(F.col("key")))]
    blocks = placed.select(_block(F.col("key"), F.col("num_blocks")).alias("block"), "num_blocks", *masks).groupBy("block").agg(
        F.max("num_blocks").alias("num_blocks"), *[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)])
    return blocks.select("block", F.array(*[f"w{i}" for i in range(WORDS)]).alias("words"), "num_blocks")


def might_contain(rows: DataFrame, bloom: DataFrame, key_col: str, hit_col: str = "bloom_hit") -> DataFrame:
    """Adds ``hit_col``: whether the filter reports the row's key as present; false for null."""
    num_blocks = bloom.select(F.max("num_blocks")).scalar()
    blocks = broadcast_if_bounded(bloom.select(F.col("block").alias("_block"), F.col("words").alias("_words")), NARROW_ROWS)
    joined = rows.join(blocks, _block(F.col(key_col), num_blocks) == F.col("_block"), "left")
    present = F.lit(True)
    for i, mask in enumerate(_masks(F.col(key_col))):
        present &= F.get("_words", F.lit(i)).bitwiseAND(mask) != 0
    return joined.withColumn(hit_col, F.coalesce(present & F.col(key_col).isNotNull(), F.lit(False))).drop("_block", "_words")
