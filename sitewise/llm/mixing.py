"""Mix the sources of a corpus to target weights, measured in words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewise.llm.shared import word_count, written


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """Words that each source contributes, from one row per source.

    ``sizes`` has source, source_size and documents.  Sources in code-point
    order (null last) take the weights in turn and share ``share`` times all
    words.  No target exceeds ``most_repeats`` times its source; what a capped
    source leaves goes to the others by weight.  Sorted by cap per unit of
    weight, the capped sources come first, so running sums find the level at
    which the rest share.  The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filling = Window.orderBy("fills_at", "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        sizes.withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                           (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        # The first source that the level does not fill sets it for all after it.
        .withColumn("shared", F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", "source_no", "level")))
                    .over(everything)["level"])
        .withColumn("target", F.least(F.col("cap"), F.coalesce(F.col("shared") * F.col("weight"), F.col("cap"))))
        .select("source", "source_no", "source_size", "documents", "target")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most_repeats: float = 2.0, seed: int = 42) -> DataFrame:
    """All columns of ``docs`` with size, source_size, target and taken, the words that the mix takes.

    Each document gets a pseudo-random key from its id.  A source takes all its
    documents as many whole times as its target allows, and then documents in
    key order up to the exact word; the last one is taken in part.  The key
    range of a source is cut into about as many slices as a slice has rows:
    sums of slices give each slice its start, so no source is in one task.

    Null text has size 0; null sources form one source; a repeated row counts
    each time.  Columns of ``docs`` named like the four new ones are replaced.
    """
    point = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) * F.lit(2.0 ** -53)
    keys = [F.col("source").alias("of"), word_count(F.col("text")).alias("size"), point.alias("point")]
    sized = written(docs.select(*keys), "mix-sizes")
    targets = source_targets(
        sized.groupBy(F.col("of").alias("source")).agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")),
        weights, share, most_repeats)

    def placed(rows: DataFrame) -> DataFrame:
        return (rows.join(targets, F.col("source").eqNullSafe(F.col("of")))
                .withColumn("slice", F.floor(F.col("point") * F.ceil(F.sqrt("documents")))))

    slices = placed(sized).groupBy("source_no", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("source_no", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("start"))
    within = (Window.partitionBy("source_no", "slice").orderBy("point", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(F.lit(0))
    new = ["size", "source_size", "target", "taken"]
    kept = {name: f"document_{k}" for k, name in enumerate(docs.columns) if name not in new}
    own = [F.col(name).alias(inner) for name, inner in kept.items()]
    return (
        placed(docs.select(*own, "doc_id", *keys))
        .withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, ["source_no", "slice"])
        .withColumn("epochs", epochs)
        .withColumn("rest", words - F.col("epochs") * F.col("source_size") - F.col("start") - F.col("before"))
        .withColumn("taken", (F.col("epochs") * F.col("size") + F.least("size", F.greatest(F.lit(0), "rest"))).cast("long"))
        .select(*[F.col(inner).alias(name) for name, inner in kept.items()], *new)
    )
