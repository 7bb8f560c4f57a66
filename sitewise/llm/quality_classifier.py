"""Document quality learned from trusted good documents and the unlabelled corpus."""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewise.llm.shared import written

_SYMBOL = re.compile(r"[#$%&*|<>{}\\^~=]")
_EDGES = (0.005, 0.02, 0.05, 0.1, 0.2, 0.35, 0.6)
MEASURES = ("symbols", "shouts", "capital words", "repeated words", "new words", "repeated lines", "digits", "length",
            "word length")
SIZE = len(MEASURES) * (len(_EDGES) + 1)


def measures(text: str) -> list[float]:
    """Shares between 0 and 1, in the order of MEASURES, of the whole text."""
    words = text.split()
    n = max(1, len(words))
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        len(_SYMBOL.findall(text)) / n / 2,
        text.count("!") / n,
        sum(map(str.isupper, words)) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        len(set(words)) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        sum(map(text.count, "0123456789")) / max(1, len(text)),
        n / (n + 100),
        sum(map(len, words)) / n / 20,
    ]


def describe(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with quality_bins: for each measure, the number of its interval."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = [[k * (len(_EDGES) + 1) + bisect(_EDGES, x) for k, x in enumerate(measures(t.as_py() or ""))]
                    for t in batch.column("text")]
            yield pa.record_batch([*batch.columns[:-1], pa.array(bins, pa.list_(pa.int32()))], batch.schema.names)

    docs = docs.drop("quality_bins").withColumn("quality_bins", F.lit(None).cast("array<int>"))
    return docs.mapInArrow(run, docs.schema)


def estimate_prior(among_all: np.ndarray, among_good: np.ndarray, least: float = 0.2) -> float:
    """Share of good documents in the corpus.

    Good documents are part of all, so an event that holds a share p of them
    holds at least prior * p of all.  The event that excludes bad documents
    best gives the smallest ratio; events with under ``least`` of the good
    documents are too noisy to tell.
    """
    common = among_good >= least
    return float(np.clip((among_all[common] / among_good[common]).min(initial=1.0), 0.01, 0.99))


def fit_weights(among_all: np.ndarray, among_good: np.ndarray, prior: float, penalty: float = 1e-4,
                steps: int = 4000) -> np.ndarray:
    """Weights of the intervals that minimise the non-negative unbiased risk under squared loss.

    ``among_*`` hold how often two intervals occur together.  They are all that
    the risk depends on: good documents weigh ``prior``, and the risk of bad
    ones is that of all less that of good ones.  Where this estimate falls
    below zero it has been overfitted, and the step raises it instead.
    """
    weights = np.zeros(len(among_all))
    mean_all, mean_good = np.diag(among_all), np.diag(among_good)
    rate = 1 / max(1e-9, np.linalg.norm(among_all, 2) + prior * np.linalg.norm(among_good, 2))
    as_bad = lambda m, mean: (1 + 2 * weights @ mean + weights @ m @ weights) / 4
    for _ in range(steps):
        slope_bad = (mean_all + among_all @ weights - prior * (mean_good + among_good @ weights)) / 2
        if as_bad(among_all, mean_all) - prior * as_bad(among_good, mean_good) < 0:
            step = -slope_bad
        else:
            step = slope_bad + prior * (among_good @ weights - mean_good) / 2
        weights -= rate * (step + penalty * weights)
    return weights


def learn(described: DataFrame, good: DataFrame) -> np.ndarray:
    """Weights from ``described`` documents and the doc_ids of trusted ``good`` ones.

    All documents count as unlabelled text.  Spark counts pairs of intervals;
    the driver gets one row for each pair, whatever the corpus size.  Without
    good documents every weight is 0, and so every score one half.
    """
    trusted = good.select(F.col("doc_id").alias("trusted_id")).distinct()
    narrow = described.select("doc_id", "quality_bins")
    marked = narrow.join(trusted, F.col("doc_id") == F.col("trusted_id"), "left").select(
        F.col("trusted_id").isNotNull().cast("long").alias("good"), "quality_bins")
    pairs = (marked.select("good", "quality_bins", F.explode("quality_bins").alias("a"))
             .select("good", "a", F.explode("quality_bins").alias("b"))
             .groupBy("a", "b").agg(F.count("*").alias("n"), F.sum("good").alias("n_good")).collect())
    among_all, among_good = np.zeros((SIZE, SIZE)), np.zeros((SIZE, SIZE))
    for a, b, n, n_good in pairs:
        among_all[a, b], among_good[a, b] = n, n_good
    if not among_good.any():
        return np.zeros(SIZE)
    per_row = len(MEASURES)
    among_all, among_good = among_all * per_row / np.trace(among_all), among_good * per_row / np.trace(among_good)
    return fit_weights(among_all, among_good, estimate_prior(among_all, among_good))


def score_quality(docs: DataFrame, good: DataFrame) -> DataFrame:
    """All columns of ``docs`` with quality_score, the probability that a document is good.

    Only the text is judged; a null text is empty.  ``good`` lists the doc_ids
    of trusted documents, which may but need not be in ``docs``.
    """
    described = describe(docs)
    weights = learn(written(described.select("doc_id", "quality_bins"), "quality-bins"), good)
    table = F.array(*[F.lit(float(w)) for w in weights])
    total = F.aggregate("quality_bins", F.lit(0.0), lambda s, k: s + F.get(table, k))
    return described.withColumn("quality_score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), (total + 1) / 2))).drop("quality_bins")
