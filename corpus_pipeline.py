"""Turn raw documents into a training mix: filter, deduplicate, decontaminate and weigh them.

Each stage takes (spark, docs, folder of tables) and works on all that the one
before it kept.  ``run`` writes every stage to the shared checkpoint folder, so
that a lost executor never sets the pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewise.llm.decontamination import find_benchmarks
from sitewise.llm.jobs import learning_labels
from sitewise.llm.line_dedup import dedup_lines
from sitewise.llm.mixing import mix_sources
from sitewise.llm.quality_classifier import score_quality
from sitewise.llm.shared import written
from sitewise.llm.simhash import near_duplicates


def apart(docs: DataFrame) -> DataFrame:
    """``docs`` with names that no operator uses for all columns but doc_id and text, in the same order."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"document_{k}" for k, c in enumerate(docs.columns)])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier doubts."""
    good = learning_labels(spark, folder).where("quality = 1")
    own = apart(docs)
    return score_quality(own, good).where("quality_score >= 0.7").select(own.columns).toDF(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each line that many documents share in one of them; documents left without words go."""
    own = apart(docs)
    kept = dedup_lines(own, least_chars=20, least_docs=3)
    return (kept.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .select(own.columns).toDF(*docs.columns)
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the largest doc_id of each group of near-duplicates, once.

    Of copies this is the one in which ``drop_shared_lines`` leaves their shared lines.
    A row is told by its id and text, so rows without an id or with the same one stay
    unless they are near-duplicates.
    """
    own = apart(docs)
    keyed = own.select(F.struct("doc_id", F.xxhash64("text").alias("copy")).alias("doc_id"), "text")
    last = (near_duplicates(keyed, shingle=3, distance=3).groupBy("component_id").agg(F.max("doc_id").alias("last"))
            .select(F.col("last.doc_id").alias("last_id"), F.col("last.copy").alias("last_copy")))
    same = F.col("doc_id").eqNullSafe(F.col("last_id")) & (F.xxhash64("text") == F.col("last_copy"))
    return (own.join(last, same, "left_semi").withColumn("copy", F.xxhash64("text")).dropDuplicates(["doc_id", "copy"])
            .select(own.columns).toDF(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    own = apart(docs)
    clean = find_benchmarks(own, benchmark, window=10).where(F.size("benchmark_spans") == 0)
    return clean.select(own.columns).toDF(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, with the words that it takes from each, repeats counted."""
    return mix_sources(docs, weights=(3, 1, 2), share=1.5, most_repeats=2.0).where("taken > 0")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
