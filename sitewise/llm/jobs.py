"""Named corpus jobs: (spark, folder of tables) -> DataFrame with one row per document.

Each reads ``<folder>/<table>.parquet`` whole, applies one operator with its
production parameters and reduces the operator's output to comparable columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewise.llm.byte_pairs import decode_tokens, encode_texts
from sitewise.llm.decontamination import find_benchmarks
from sitewise.llm.line_dedup import dedup_lines
from sitewise.llm.mixing import mix_sources
from sitewise.llm.personal_data import BASE_KINDS, find_personal_data, listed
from sitewise.llm.quality_classifier import score_quality
from sitewise.llm.quality_rules import judge_quality
from sitewise.llm.simhash import hex_digits, near_duplicates
from sitewise.llm.token_alignment import align_tokens, rate_links
from sitewise.llm.token_counts import count_tokens
from sitewise.llm.toxicity import held_out, score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def learning_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the documents that are not held out."""
    return _table(spark, folder, "labels").where(~held_out(F.col("doc_id")))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    mixed = mix_sources(_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most_repeats=2.0)
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2048 tokens.

    ``tokenizers`` is the folder of tokenizer files, by default TOKENIZER_DIR.
    """
    counts = count_tokens(_table(spark, folder, "documents"), _tokenizer_file("word_bpe_49k.json", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts per base kind, all spans, and a digest of the base ones."""
    found = find_personal_data(_table(spark, folder, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document's words, symbols and repetition, and whether the rules keep it."""
    return judge_quality(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def deduped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per document, how many go as shared ones, and a digest of the rest."""
    kept = dedup_lines(_table(spark, folder, "documents").select("doc_id", "text"), least_chars=20, least_docs=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _judged(scores: DataFrame, score: str, least: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col(score).alias("score"),
                         (F.col(score) >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, learned from trusted good documents and all texts."""
    good = learning_labels(spark, folder).where("quality = 1")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return _judged(score_quality(docs, good), "quality_score", 0.7)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How surely each document is toxic."""
    docs = _table(spark, folder, "documents")
    return _judged(score_toxicity(docs, learning_labels(spark, folder)), "toxicity_score", 0.3)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside passages of benchmark items, and a digest of the items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmarks(docs, _table(spark, folder, "benchmark"), window=10)
    hit = F.aggregate("benchmark_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id", F.col("benchmark_words").alias("n_words"), hit.alias("n_hit"),
        F.size("benchmark_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark_items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest doc_id it is linked to."""
    linked = near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=3)
    return linked.withColumn("fingerprint", hex_digits(F.col("fingerprint")))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of each document, and digests of them and of the text they decode to.

    ``tokenizers`` is the folder of tokenizer files, by default TOKENIZER_DIR.
    """
    path = _tokenizer_file("byte_bpe_50k.json", tokenizers)
    tokens = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), path)
    return decode_tokens(tokens, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers lie over one another in each document.

    ``tokenizers`` is the folder of tokenizer files, by default TOKENIZER_DIR.
    """
    aligned = align_tokens(_table(spark, folder, "documents").select("doc_id", "text"),
                           _tokenizer_file("byte_bpe_50k.json", tokenizers),
                           _tokenizer_file("piece_bpe_32k.model", tokenizers))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return rate_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
