"""Stages of the corpus pipeline on built rows; all texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

WORDS = "the of red blue tree stone river cloud light sound moon grass bird winter song paper".split()
#: Extra columns are named like those that the operators add.
EXTRA = ["quality_bins", "quality_score", "n_lines", "n_dropped", "row", "component_id", "benchmark_spans", "size", "target", "slice", "of"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(11)
    text = lambda n: " ".join(rng.choices(WORDS, k=n))
    passage = text(12)
    texts = [text(80) for _ in range(60)]
    texts += [texts[3], f"{text(30)} {passage} {text(30)}", None, "", text(20_000)]
    rows = [(k, t, "s1" if k % 3 else None, "en", len(t or ""), *["kept"] * len(EXTRA)) for k, t in enumerate(texts)]
    rows += [rows[5], (None, text(80), "s1", None, None, *["kept"] * len(EXTRA))]
    schema = "doc_id long, text string, source string, lang string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(k, 1) for k in range(40)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_keep_columns_and_take_odd_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        for given in (docs, docs.limit(0)):
            found = stage(spark, given, folder)
            rows = found.collect()
            assert len(rows) <= given.count()
            if name != "source mix":
                assert found.columns == docs.columns and found.dtypes == docs.dtypes
                assert all(r[c] == "kept" for r in rows for c in EXTRA)


def test_copies_and_benchmark_passages_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    one_each = [r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, folder).collect()]
    assert len(one_each) == len(set(one_each)) and {5, 60} <= set(one_each) and 3 not in one_each
    clean = {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, folder).collect()}
    assert clean == {r.doc_id for r in docs.collect()} - {61}


def test_shared_lines_outlive_their_copies(spark, folder):
    rng = random.Random(12)
    line = "a line that many documents share"
    body = " ".join(rng.choices(WORDS, k=5000))
    texts = [" ".join(rng.choices(WORDS, k=90)), body, body]
    docs = spark.createDataFrame([(k, f"{t}\n{line}", 0) for k, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each(spark, corpus_pipeline.drop_shared_lines(spark, docs, folder), folder).collect()
    assert len(kept) == 2 and sum(line in r.text for r in kept) == 1


def test_only_near_duplicates_replace_one_another(spark, folder):
    rng = random.Random(13)
    a, b, c, d = (" ".join(rng.choices(WORDS, k=90)) for _ in range(4))
    docs = spark.createDataFrame([(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (8, a)], "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, docs, folder).collect()]
    assert len(kept) == 4 and set(kept) == {(None, b), (7, c), (7, d), (8, a)}


def test_repeated_rows_stay_single_in_the_mix(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.mix(spark, docs, folder)
    assert mixed.where("doc_id = 5").count() <= 2
    words = sum(r["size"] for r in mixed.collect())
    assert sum(r.taken for r in mixed.collect()) == pytest.approx(1.5 * words, rel=0.35)
