"""Versioned layer folders: write a run, validate it, publish it with a manifest.

Parquet has no multi-table transaction, so a layer (bronze, silver, gold, an
export) is written as a run under ``<root>/runs/<run_id>/`` and published by
writing one small, immutable manifest file under ``<root>/_published/``.
Readers resolve the run of the newest manifest, so a failed or interrupted run
is never seen and the previous run stays readable.  An earlier run becomes
current again by another manifest.  Nothing is ever deleted: earlier runs
remain until an operator prunes them.

File-system access goes through Hadoop's FileSystem API, so the same code
works on local disk, HDFS and object stores.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from sitewise.session import checkpoint_dir

WAREHOUSE_CONF = "spark.sitewise.warehouse.dir"
# The second version of the format writes ids that follow one another as what differs from the one before.
PACKED = {"compression": "zstd", "parquet.compression.codec.zstd.level": "9", "parquet.writer.version": "PARQUET_2_0"}


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for layers written by the named jobs.

    Read from ``spark.sitewise.warehouse.dir``; when unset, a folder inside
    the session's checkpoint directory (itself a shared location).
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/sitewise-warehouse"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails if it already exists (files are never replaced)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    if not exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def input_signature(spark: SparkSession, path: str) -> str:
    """Digest of the names, sizes and times of all files under ``path``; another one means changed input."""
    fs, p = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()[:16]


def new_run_id() -> str:
    """Sortable, unique run id: UTC time plus a random suffix."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class VersionedStore:
    """A folder of runs, each holding named tables, with published manifests."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        """With ``run_id``, tables are read from that run and not from the newest one."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id

    def _run_to_read(self) -> str:
        if self.run_id:
            return self.run_id
        manifest = self.current()
        if manifest is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return manifest["run_id"]

    def pinned(self) -> VersionedStore:
        """This store at the run that is published now, whatever is published later."""
        return VersionedStore(self.spark, self.root, self._run_to_read())

    def table_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/runs/{run_id}/{table}"

    def write(self, run_id: str, table: str, df: DataFrame, fmt: str = "parquet",
              options: dict | None = None, partition_by: list[str] | None = None) -> str:
        """Write one table of a run; the run folder is new, so nothing is replaced."""
        path = self.table_path(run_id, table)
        writer = df.write.mode("errorifexists").format(fmt)
        # Runs are kept, so their tables are packed more tightly than Spark does by default.
        packed = PACKED if fmt == "parquet" else {}
        for k, v in {**packed, **(options or {})}.items():
            writer = writer.option(k, v)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def publish(self, run_id: str, info: dict) -> None:
        """Make ``run_id`` the current run by writing a manifest (one new file)."""
        body = json.dumps({"run_id": run_id, **info}, sort_keys=True, default=str)
        write_text(self.spark, f"{self.root}/_published/{new_run_id()}_{run_id}.json", body)

    def _manifests(self) -> list[str]:
        return [n for n in list_names(self.spark, f"{self.root}/_published") if n.endswith(".json")]

    def _manifest(self, name: str) -> dict:
        return json.loads(read_text(self.spark, f"{self.root}/_published/{name}"))

    def current(self) -> dict | None:
        """Manifest of the run that is read: the one the store is pinned to, or the one published last."""
        names = [n for n in self._manifests() if not self.run_id or n.endswith(f"_{self.run_id}.json")]
        return self._manifest(names[-1]) if names else None

    def make_current(self, run_id: str) -> bool:
        """Publish an earlier run again unless it is current; False if its tables or manifest are gone."""
        current = self.current()
        if current and current["run_id"] == run_id:
            return True
        names = [n for n in self._manifests() if n.endswith(f"_{run_id}.json")]
        if not names or not exists(self.spark, f"{self.root}/runs/{run_id}"):
            return False
        self.publish(run_id, self._manifest(names[-1]))
        return True

    def read(self, table: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
        """Read ``table`` from the current published run, or from the one the store is pinned to."""
        reader = self.spark.read.format(fmt)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load(self.table_path(self._run_to_read(), table))
