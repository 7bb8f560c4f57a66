"""Layer pipelines: versioned publishing, failure isolation and resumable refresh."""

import os

import pytest
from pyspark.sql import functions as F

from sitewise.plans.pipeline import full_refresh, layer_content, load_silver, refresh_gold
from sitewise.sources.csv_export import export_csv, read_export
from sitewise.sources.raw import RAW_TABLES, read_raw
from sitewise.sources.store import VersionedStore, input_signature, list_names


def test_full_refresh_resumes(spark, small, scratch):
    wh = f"{scratch}/lake"
    first = {r.stage: r.rows_written for r in full_refresh(spark, small, wh).collect()}
    assert set(first) == {"bronze", "silver", "gold"}
    runs = len(list_names(spark, f"{wh}/gold/runs"))
    again = {r.stage: r.rows_written for r in full_refresh(spark, small, wh).collect()}
    assert again == first
    assert len(list_names(spark, f"{wh}/gold/runs")) == runs      # nothing recomputed


def test_full_refresh_of_changing_input_ends_with_its_own_tables(spark, small, scratch):
    other = f"{scratch}/other"
    for t in RAW_TABLES:  # the same tables with fewer customers
        df = read_raw(spark, small, t)
        (df.where("crc32(customer_id) % 2 = 0") if t == "crm" else df).write.parquet(f"{other}/{t}.parquet")
    wh = f"{scratch}/lake"

    def content():
        return {layer: layer_content(VersionedStore(spark, f"{wh}/{layer}")) for layer in ("bronze", "silver", "gold")}

    first = full_refresh(spark, small, wh).collect()
    mine = content()
    full_refresh(spark, other, wh)
    theirs = content()
    assert all(mine[layer] != theirs[layer] for layer in mine)
    assert full_refresh(spark, small, wh).collect() == first and content() == mine
    assert len(list_names(spark, f"{wh}/silver/runs")) == 2


def test_named_jobs_keep_silver_after_a_faulty_delivery(spark, small, scratch):
    from sitewise import jobs
    root = f"{scratch}/delivery"
    for t in RAW_TABLES:
        read_raw(spark, small, t).write.parquet(f"{root}/{t}.parquet")
    jobs.load_silver(spark, root)
    silver = VersionedStore(spark, jobs._area(spark, root, "silver"))
    before = layer_content(silver)
    # A deliberately corrupted store size, made up for the test.
    read_raw(spark, small, "stores").withColumn("size_sqm", F.lit("0")).write.mode("overwrite").parquet(f"{root}/stores.parquet")
    with pytest.raises(RuntimeError, match="size_sqm"):
        jobs.load_silver(spark, root)
    assert layer_content(silver) == before
    with pytest.raises(RuntimeError, match="size_sqm"):
        jobs.refresh_gold(spark, root)
    assert VersionedStore(spark, jobs._area(spark, root, "gold")).current() is None


def test_export_job_reads_back_the_table(spark, small):
    from sitewise import jobs
    back = jobs.export_csv(spark, small)
    raw = read_raw(spark, small, "pos")
    raw = raw.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in raw.columns])
    assert back.columns == raw.columns
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_signature_changes_with_the_files(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t")
    before = input_signature(spark, scratch)
    assert input_signature(spark, scratch) == before
    spark.range(2).write.mode("append").parquet(f"{scratch}/t")
    assert input_signature(spark, scratch) != before


def test_layer_tables_are_packed_tightly(spark, scratch):
    path = VersionedStore(spark, scratch).write("run", "numbers", spark.range(100))
    files = [n for n in list_names(spark, path) if n.endswith(".parquet")]
    assert files and all(n.endswith(".zstd.parquet") for n in files)


def test_layer_tables_read_back_in_every_type(spark, tmp_path):
    numbers = spark.range(3000).selectExpr(
        "id", "if(id % 7 = 0, null, concat('TXN-', lpad(id, 9, '0'))) s", "cast(id % 5 as int) i", "id % 3 = 0 b", "id / 7 d",
        "cast(id / 7 as decimal(5,2)) small", "cast(id / 7 as decimal(18,2)) money", "cast(id / 7 as decimal(38,6)) wide",
        "date_add(date'2024-01-01', cast(id as int)) day", "timestamp_seconds(id * 977) ts")
    store = VersionedStore(spark, str(tmp_path))
    store.write("r1", "t", numbers)
    store.publish("r1", {})
    assert store.read("t").orderBy("id").collect() == numbers.orderBy("id").collect()
