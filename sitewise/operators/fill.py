"""Filling missing values from related rows with window functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from sitewise.session import checkpoint_dir


def fill_from_group(df: DataFrame, column: str, key: str) -> DataFrame:
    """A null value takes the greatest value of its group (repeats included)."""
    w = Window.partitionBy(key)
    return df.withColumn(column, F.coalesce(F.col(column), F.max(column).over(w)))


def fill_from_neighbours(df: DataFrame, column: str, key: str, order: str) -> DataFrame:
    """A null takes the previous row's value in its group, else the next row's.

    One step only: a run of nulls is not filled beyond its ends.
    """
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumn(column, F.coalesce(F.col(column), F.lag(column).over(w),
                                            F.lead(column).over(w)))


def fill_from_predecessor(df: DataFrame, group: Column, order: str, valid: Column,
                          values: Sequence[str], partitions: int | None = None) -> DataFrame:
    """As-of lookup of the nearest earlier row whose ``valid`` flag holds.

    For each row, ``_prev_<value>`` holds the values of the row with the
    greatest ``order`` value strictly below its own, within ``group``, among
    rows where ``valid`` is true; null when there is none.  Rows sharing an
    ``order`` value are never each other's predecessor.

    The scan is two-level so that one large group does not become one task:
    rows are range-partitioned on (group, order) - sampled boundaries split a
    large group across partitions and never split equal keys - and the
    lookup runs inside each (group, partition) slice.  A slice whose first
    rows have no predecessor inside it takes the last valid row of the
    group's earlier slices from a table with one row per (group, partition).
    The slices are checkpointed: planned twice, they would be sampled twice,
    with other boundaries each time.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = F.when(valid, F.struct(F.col(order).alias("_o"), *[F.col(v) for v in values]))
    sliced = (df.withColumn("_grp", group)
                .repartitionByRange(n, F.col("_grp"), F.col(order))
                .withColumn("_slice", F.spark_partition_id())
                .withColumn("_valid_row", packed)
                .checkpoint(eager=True))
    in_slice = Window.partitionBy("_grp", "_slice").orderBy(order)
    sliced = sliced.withColumn("_order_rank", F.dense_rank().over(in_slice))
    earlier = (Window.partitionBy("_grp", "_slice").orderBy("_order_rank")
               .rangeBetween(Window.unboundedPreceding, -1))
    sliced = sliced.withColumn("_local_prev", F.last("_valid_row", ignorenulls=True).over(earlier))
    # Last valid row of each (group, slice): at most one row per group and partition.
    tails = sliced.groupBy("_grp", "_slice").agg(F.max("_valid_row").alias("_tail"))
    before = (Window.partitionBy("_grp").orderBy("_slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = tails.select("_grp", "_slice",
                         F.last("_tail", ignorenulls=True).over(before).alias("_carry"))
    out = sliced.join(carry, ["_grp", "_slice"], "left")
    prev = F.coalesce(F.col("_local_prev"), F.col("_carry"))
    for v in values:
        out = out.withColumn(f"_prev_{v}", prev.getField(v))
    return out.drop("_grp", "_slice", "_valid_row", "_order_rank", "_local_prev", "_carry")


def fill_running_mean(df: DataFrame, columns: Sequence[str], group: Column,
                      order: Sequence[Column], scale: int = 2) -> DataFrame:
    """A null takes the mean of its group's non-null values up to and including its order key.

    Peers (rows with the same order key) share the same mean; a group with no
    value yet gives 0.
    """
    w = Window.partitionBy(group).orderBy(*order)
    for c in columns:
        dtype = df.schema[c].dataType.simpleString()
        mean = F.round(F.avg(F.col(c)).over(w), scale)
        df = df.withColumn(c, F.coalesce(F.col(c), mean, F.lit(0)).cast(dtype))
    return df
