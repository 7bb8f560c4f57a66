"""Removing marked copies and keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def drop_marked_duplicates(df: DataFrame, key: str, mode: str = "suffix",
                           marker: str = "DUP") -> DataFrame:
    """Drop rows whose key carries the copy marker (any case), and null keys.

    ``mode='suffix'`` drops keys ending in the marker, ``'contains'`` drops
    keys containing it anywhere.
    """
    k = F.upper(F.col(key))
    if mode == "suffix":
        marked = k.endswith(marker.upper())
    elif mode == "contains":
        marked = k.contains(marker.upper())
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return df.filter(F.col(key).isNotNull() & ~marked)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order``.

    ``order`` must end in a total order (callers append the remaining raw
    columns) so the choice does not depend on partitioning or retries.
    Catalyst plans a top-1-per-group filter for the window.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_keep_rank", F.row_number().over(w))
              .filter(F.col("_keep_rank") == 1).drop("_keep_rank"))


def ascending_all(columns: Sequence[str]) -> list[Column]:
    """Ascending, nulls-first order over the given columns, used as a tie-break."""
    return [F.col(c).asc_nulls_first() for c in columns]
