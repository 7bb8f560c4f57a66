"""Exact ranks and quantile tiles over a whole table.

``ntile`` over an unpartitioned window sends every row to one task.  These
operators instead range-partition the rows on the full sort key, number the
rows inside each partition, and add the row counts of the earlier partitions,
which are a table of one row per partition.  The result equals the
single-partition window row for row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, functions as F

from sitewise.session import checkpoint_dir


def global_row_number(df: DataFrame, order: Sequence[Column], out_col: str,
                      partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row under ``order``, and ``_rows`` = row count.

    ``order`` must be a total order (end it with a unique key) so positions
    are reproducible.  Rows are range-partitioned on the sort key (sampled
    boundaries, so one heavy value cannot pile up in a single task), sorted
    inside partitions and checkpointed to the shared checkpoint folder, so
    every consumer sees the same partition numbers even after a lost executor.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id().cast("bigint")
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                  .withColumn("_part", part)
                  .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part, 33))
                  .checkpoint(eager=True))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a bounded table, so a single-task window is safe.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_rows"))
    return (numbered.join(F.broadcast(offsets), "_part")
                    .withColumn(out_col, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
                    .drop("_part", "_pos", "_offset"))


def exact_ntiles(df: DataFrame, tiles: int, measures: Mapping[str, Column], key: str, descending_key: bool = False,
                 partitions: int | None = None) -> DataFrame:
    """Add, per measure, NTILE(tiles) over the whole table by its value (nulls first) and then by the unique ``key``.

    All measures are ranked in one sort of narrow rows (measure, value, key).
    Only the last row of each tile is taken from it: every row then finds its
    tiles by comparing itself with those few, without a join.  Measures must be numbers that fit a decimal(38,4).
    """
    value = lambda measure: measure.cast("decimal(38,4)")
    stacked = df.select(key, F.inline(F.array(*[F.struct(F.lit(k).alias("_measure"), value(m).alias("_value"))
                                                for k, m in enumerate(measures.values())])))
    by_key = F.col(key).desc() if descending_key else F.col(key).asc()
    ranked = global_row_number(stacked, [F.col("_measure"), F.col("_value"), by_key], "_rank", partitions)
    # The measures follow one another, each with as many rows as the table.
    rows, tile = F.expr(f"_rows div {len(measures)}"), F.col("_tile")
    last_of_tile = F.col("_measure") * rows + tile * F.floor(rows / tiles) + F.least(tile, rows % tiles)
    borders = (ranked.withColumn("_tile", F.explode(F.sequence(F.lit(1), F.lit(tiles - 1)))).where(F.col("_rank") == last_of_tile)
               .select("_measure", "_value", key).collect())

    def after(measure: Column, border: Row) -> Column:
        bound, tie = F.lit(border["_value"]).cast("decimal(38,4)"), F.lit(border[key])
        later = F.col(key) < tie if descending_key else F.col(key) > tie
        above = measure.isNotNull() if border["_value"] is None else F.coalesce(measure > bound, F.lit(False))
        return (above | (measure.eqNullSafe(bound) & later)).cast("int")

    return df.withColumns({
        name: sum((after(value(m), b) for b in borders if b["_measure"] == k), F.lit(1))
        for k, (name, m) in enumerate(measures.items())})


def rank_within(df: DataFrame, out_col: str, order: Sequence[Column],
                partition: Sequence[str | Column] = ()) -> DataFrame:
    """1-based row_number per partition; for tables of bounded size (one row per county or store)."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(out_col, F.row_number().over(w))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows under ``order`` with their rank 1..k.

    The limit is applied before numbering, so Spark plans a per-task top-k
    (TakeOrderedAndProject) and only k rows per task reach the final ranking.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
