"""Drop lines that many documents share, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewise.llm.shared import WHITE_SPACE, lower_ascii, written

BITS = 64


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _copy(text: Column) -> Column:
    """With doc_id this names a row; equal rows get, and need, the same bitmap."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def ordered_lines(docs: DataFrame, least_chars: int = 20) -> DataFrame:
    """One row per line and document that holds it, with the positions, in range order.

    Ranges run over hash, document and row, so a line that is everywhere spreads
    over many of them while each rarer line stays in one.  Two independent
    64-bit hashes stand for a line: one alone would collide among trillions.
    """
    line = F.btrim(F.col("line"), F.lit(WHITE_SPACE))
    order = ["h1", "h2", "doc_id", "copy"]
    placed = (docs.select("doc_id", _copy(F.col("text")).alias("copy"),
                          F.posexplode(_lines(lower_ascii(F.col("text")))).alias("pos", "line"))
              .where(F.char_length(line) >= least_chars)
              .select(F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2"), "doc_id", "copy", "pos"))
    return written(placed.repartitionByRange(*order).groupBy(*order).agg(F.sort_array(F.collect_list("pos")).alias("places"))
                   .sortWithinPartitions(*order), "ordered-lines")


def keep_bitmaps(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """Per document with dropped lines: doc_id, copy and a sparse bitmap.

    ``dropped`` maps a block of 64 lines to the bits of those that go; blocks
    without such lines are left out, so a document that loses nothing has no
    row here.  Lines are compared without white space at the ends and with A-Z
    in lower case; shorter ones than ``least_chars`` code points always stay.
    The rows of a line lie together, so each task sums them to one row before
    the shuffle that finds its holder with the largest doc_id.
    """
    ordered = ordered_lines(docs, least_chars)
    holders = ordered.groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
    common = written(holders.where(F.col("n_docs") >= least_docs).select("h1", "h2", "keeper"), "common-lines")
    gone = (ordered.join(common, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .select("doc_id", "copy", F.explode("places").alias("pos")))
    bit = F.expr(f"shiftleft(1L, pos % {BITS})")
    return (gone.groupBy("doc_id", "copy", F.floor(F.col("pos") / BITS).cast("int").alias("block"))
            .agg(F.bit_or(bit).alias("bits"))
            .groupBy("doc_id", "copy")
            .agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped")))


def dedup_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """All columns of ``docs`` with the kept lines as text, and n_lines and n_dropped.

    A null text counts as one empty line and becomes an empty text.  Equal rows
    count as one document, rows that share only the doc_id as several; one
    without an id keeps a common line only if no holder has an id.
    """
    bitmaps = keep_bitmaps(docs, least_chars, least_docs).select(
        F.col("doc_id").alias("_line_dedup_id"), F.col("copy").alias("_line_dedup_copy"),
        F.col("dropped").alias("_line_dedup_dropped"))
    same = F.col("doc_id").eqNullSafe(F.col("_line_dedup_id")) & (_copy(F.col("text")) == F.col("_line_dedup_copy"))
    joined = docs.join(bitmaps, same, "left")
    lines = _lines(F.col("text"))
    bits = lambda pos: F.coalesce(F.try_element_at(F.col("_line_dedup_dropped"), F.floor(pos / BITS).cast("int")), F.lit(0).cast("long"))
    kept = F.when(F.col("_line_dedup_dropped").isNull(), lines).otherwise(
        F.filter(lines, lambda _, pos: F.getbit(bits(pos), pos % BITS) == 0))
    return (joined.withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("_line_dedup_kept", kept)
            .withColumn("n_dropped", F.col("n_lines") - F.size("_line_dedup_kept"))
            .withColumn("text", F.array_join("_line_dedup_kept", "\n"))
            .drop("_line_dedup_id", "_line_dedup_copy", "_line_dedup_dropped", "_line_dedup_kept"))
