"""Counts and percentages of the values of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def value_shares(df: DataFrame, column: str, distinct: str | None = None) -> DataFrame:
    """One row per distinct value (null included): row_count and its percentage of all rows.

    With ``distinct``, counts distinct values of that column instead of rows.
    The per-value counts are computed with a partial (map-side) aggregate; the
    grand total is a scalar subquery over the input.
    """
    measure = F.countDistinct(distinct) if distinct else F.count(F.lit(1))
    counts = df.groupBy(F.col(column).cast("string").alias("value")).agg(measure.alias("row_count"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.select("value", F.col("row_count").cast("bigint").alias("row_count"),
                         (F.lit(100.0) * F.col("row_count") / total).alias("percentage"))
