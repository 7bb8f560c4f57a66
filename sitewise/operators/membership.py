"""Telling rows whose key is in a large set, without moving the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Words of 64 bits in a filter: at most so many rows are sent to every executor, however many keys there are.
WORDS = 1 << 20


def _place(key: Column) -> tuple[Column, Column]:
    """The word of a filter that a key belongs to, and the two bits that it sets there."""
    mixed = F.xxhash64(key)
    bit = lambda skip: F.call_function("shiftleft", F.lit(1).cast("bigint"),
                                       F.shiftright(mixed, skip).bitwiseAND(F.lit(63)).cast("int"))
    return mixed.bitwiseAND(F.lit(WORDS - 1)), bit(20).bitwiseOR(bit(26))


def mark_members(rows: DataFrame, key: Column, members: DataFrame, member: Column, out_col: str) -> DataFrame:
    """Add ``out_col``: whether ``key`` is among the ``member`` values of ``members``; nulls are equal.

    It holds for every member and, by chance, for a few other keys (a Bloom filter),
    so use it to pick rows for work that leaves those others as they are.  Rows of
    equal keys are always marked alike.
    """
    word, bits = _place(member)
    found = members.select(word.alias("_word"), bits.alias("_bits")).groupBy("_word").agg(F.bit_or("_bits").alias("_found"))
    word, bits = _place(key)
    marked = rows.withColumn("_word", word).join(F.broadcast(found), "_word", "left")
    return marked.withColumn(out_col, F.coalesce(F.col("_found").bitwiseAND(bits) == bits, F.lit(False))).drop("_word", "_found")
