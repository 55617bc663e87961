"""A filter on keys that is small enough for every task, so that long rows without a match stay where they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words of the filter. Its size is fixed; with more keys it lets more other rows through.
FILTER_WORDS = 1 << 19


def _place(key: str) -> tuple[Column, Column]:
    """The key's word in the filter, and its bit there."""
    at = F.pmod(F.xxhash64(key), F.lit(64 * FILTER_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(63).cast("int"))
    return F.shiftright(at, 6), bit


def mark_possible(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add ``possible``: false only where the row's key is surely not among ``keys``.

    A join of the possible rows with ``keys`` gives what a join of all rows would.
    """
    word, bit = _place(key)
    filled = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    found = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    joined = rows.withColumn("_word", word).join(F.broadcast(filled), "_word", "left")
    return joined.select(*rows.columns, found.alias("possible"))
