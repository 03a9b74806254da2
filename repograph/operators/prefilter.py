"""Dropping rows before a join that would drop them anyway.

A join that keeps few rows of a large table still shuffles all of them.  Here every key of the other side sets one bit
in a table of bits, which is small enough to be sent to every task, and rows whose bit is not set go before any
shuffle.  Different keys may share a bit, so a few rows too many are left for the join, but never one too few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark sends a table of so few keys to every task by itself.
FEW_KEYS = 100_000
# With one key to 16 bits, about 6% of the rows to drop are left.
BITS_PER_KEY = 16
# 32 MB.  More keys than this has room for leave more rows, but take no more memory.
MOST_BITS = 2**28
# Words of 64 bits in one row of the table.
ROW_WORDS = 512


def _places(keys: list[str], bits: int) -> tuple[Column, Column]:
    """The word that holds the bit of ``keys``, and the bit's place in it."""
    place = F.pmod(F.xxhash64(*keys), F.lit(bits).cast("bigint"))
    return F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")


def key_bits(keys: DataFrame, bits: int) -> DataFrame:
    """``_row, _words``: a table of ``bits`` bits in which those of ``keys`` are set."""
    word, bit = _places(keys.columns, bits)
    unset = keys.sparkSession.range(bits // 64).select(F.col("id").alias("_word"), F.lit(0).cast("bigint").alias("_bits"))
    chosen = keys.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("_bits"))
    words = unset.union(chosen).groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    row = words.groupBy(F.floor(F.col("_word") / ROW_WORDS).alias("_row")).agg(F.array_sort(F.collect_list(F.struct("_word", "_bits"))).alias("_words"))
    return row.select("_row", F.col("_words._bits").alias("_words"))


def likely_joined(rows: DataFrame, columns: list[str], keys: DataFrame, most: int) -> DataFrame:
    """``rows`` without most of those whose ``columns`` equal no row of ``keys``, of which there are at ``most`` so many.

    For use before an inner or semi-join with ``keys``; the columns of both must have the same types in the same order."""
    if most < FEW_KEYS:
        return rows
    bits = min(MOST_BITS, max(64 * ROW_WORDS, 1 << (most * BITS_PER_KEY - 1).bit_length()))
    word, bit = _places(columns, bits)
    is_set = F.getbit(F.get("_words", F.pmod(word, F.lit(ROW_WORDS)).cast("int")), bit) == 1
    return rows.join(F.broadcast(key_bits(keys, bits)), (F.floor(word / ROW_WORDS) == F.col("_row")) & is_set, "left_semi")
