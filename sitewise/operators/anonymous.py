"""Capping the share of anonymous sale lines.

If more lines carry the anonymous sentinel than ``floor(share * lines)``,
whole transactions holding anonymous lines are taken in the order of a
seeded hash of their id until no more than that many anonymous lines remain;
each taken transaction's anonymous lines get one generated customer id.

The running total in hash order is computed without a global sort: the
64-bit hash space is cut into 1024 equal buckets (hashes are uniform, so the
buckets are balanced), bucket totals give each bucket's starting offset, and
only the one bucket where the cap is crossed needs a running sum.  The taken
transactions are then all up to the last one in hash order, so each line is
judged by itself and no line is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

ANONYMOUS = "ANONYMOUS"
GENERATED_PREFIX = "GEN-"
BUCKET_BITS = 10


def cap_anonymous_share(pos: DataFrame, share: float = 0.05, seed: int = 42) -> DataFrame:
    """All lines, with enough anonymous transactions given generated ids to respect the cap."""
    anon = pos.filter(F.col("customer_id") == ANONYMOUS)
    per_tx = (anon.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_a"))
              .withColumn("_h", F.xxhash64(F.lit(seed), F.col("transaction_id")))
              .withColumn("_b", F.shiftright(F.col("_h"), 64 - BUCKET_BITS)))
    lines = pos.select(F.count(F.lit(1))).scalar()
    anon_lines = anon.select(F.count(F.lit(1))).scalar()
    excess = anon_lines - F.floor(F.lit(share) * lines)
    buckets = per_tx.groupBy("_b").agg(F.sum("_a").alias("_bucket_total"))
    # At most 2**BUCKET_BITS rows: a single-task window is safe here.
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_bucket_start", F.coalesce(F.sum("_bucket_total").over(before),
                                                             F.lit(0)))
    per_tx = per_tx.join(F.broadcast(buckets), "_b")
    start, total = F.col("_bucket_start"), F.col("_bucket_total")
    edge = per_tx.filter((start < excess) & (start + total >= excess))
    in_bucket = Window.partitionBy("_b").orderBy("_h", "transaction_id").rowsBetween(
        Window.unboundedPreceding, -1)
    edge = (edge.withColumn("_before", start + F.coalesce(F.sum("_a").over(in_bucket), F.lit(0)))
            .filter(F.col("_before") < excess))
    last = edge.select(F.max(F.struct("_h", "transaction_id"))).scalar()
    place = F.struct(F.xxhash64(F.lit(seed), F.col("transaction_id")).alias("_h"), F.col("transaction_id"))
    taken = F.col("transaction_id").isNotNull() & (place <= last)
    generated = F.concat(F.lit(GENERATED_PREFIX), F.col("transaction_id"))
    customer = F.when(taken & (F.col("customer_id") == ANONYMOUS), generated) \
        .otherwise(F.col("customer_id"))
    return pos.select(*[customer.alias(c) if c == "customer_id" else F.col(c) for c in pos.columns])
