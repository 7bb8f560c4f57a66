"""CSV files read back value for value, also where records are cut by the borders of tasks."""

import csv
import glob
import random

import pytest
from sitewise.sources.csv_export import export_csv, read_export
from sitewise.sources.raw import read_raw_csv

VALUES = ["a", 'say "x"', "line\nbreak", "cr\r\nlf", "lone\rcr", " outer ", "back\\slash\\", "a,b", '"', "\n", "é x", "", None, '\\"',
          "NULL", "#x", '""\n""', "x" * 300]
HEADER = ["size_sqm", "store_id", "store_name", "county", "format"]


def write(path, rows, header=HEADER):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\r\n").writerows([header, *rows])


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_records_with_line_breaks_in_many_tasks(spark, tmp_path, small_splits):
    rng = random.Random(3)
    rows = [[str(k), *rng.choices(VALUES, k=4)] for k in range(600)]
    (tmp_path / "stores.csv").mkdir()
    write(tmp_path / "stores.csv" / "a.csv", rows[:400])
    write(tmp_path / "stores.csv" / "b.csv", rows[400:] + rows[:5])
    got = read_raw_csv(spark, str(tmp_path / "stores.csv"), "stores")
    expected = sorted(repr([v or None for v in row]) for row in rows + rows[:5])
    assert sorted(repr([r[c] for c in HEADER]) for r in got.collect()) == expected


def test_broken_files_stop_the_job(spark, tmp_path):
    for name, rows, header in (("short", [["1", "2"]], HEADER), ("long", [["1", "2", "3", "4", "5", "6"]], HEADER)):
        write(tmp_path / name, rows, header)
        with pytest.raises(Exception, match="(?i)malformed"):
            read_raw_csv(spark, str(tmp_path / name), "stores").collect()
    (tmp_path / "mixed").mkdir()
    write(tmp_path / "mixed" / "a.csv", [["1", "2", "3", "4", "5"]])
    write(tmp_path / "mixed" / "b.csv", [["1", "2", "3", "4", "5"]], HEADER[::-1])
    with pytest.raises(Exception, match="different headers"):
        read_raw_csv(spark, str(tmp_path / "mixed"), "stores").collect()
    write(tmp_path / "empty", [])
    assert read_raw_csv(spark, str(tmp_path / "empty"), "stores").count() == 0


def test_export_is_cut_into_files_of_few_rows(spark, scratch):
    table = spark.range(0, 25, 1, 1).selectExpr("concat('line\n', id) as text")
    run = export_csv(table, f"{scratch}/export", rows_per_file=10)
    assert len(glob.glob(f"{scratch}/export/runs/{run}/data/part-*.csv")) == 3
    assert sorted(r.text for r in read_export(spark, f"{scratch}/export").collect()) == sorted(r.text for r in table.collect())
