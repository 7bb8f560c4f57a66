"""Exporting tables as CSV files with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sitewise.sources.store import VersionedStore, new_run_id

# Quote with '"', double embedded quotes, and keep surrounding spaces (Spark trims them
# on write unless told otherwise).
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# A file whose values may hold line breaks is read by one task, so files are kept small.
ROWS_PER_FILE = 500_000


def export_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write ``df`` as a new export under ``path`` and publish it; returns the run id.

    Values holding commas, quotes or line breaks are quoted, quotes doubled.
    No file holds more than ``rows_per_file`` rows.
    A later export at the same path replaces this one for readers
    (:func:`read_export`); the files of earlier exports are left in place.
    """
    store = VersionedStore(df.sparkSession, path)
    run_id = new_run_id()
    store.write(run_id, "data", df, fmt="csv", options={**CSV_OPTIONS, "maxRecordsPerFile": str(rows_per_file)})
    store.publish(run_id, {"format": "csv", "columns": df.columns})
    return run_id


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The current export at ``path``, every column a string; empty values read as null."""
    df = VersionedStore(spark, path).read("data", fmt="csv", options=CSV_OPTIONS)
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in df.columns])
