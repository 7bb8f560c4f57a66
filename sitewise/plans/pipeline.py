"""Layer pipelines: silver load, gold refresh and the resumable full refresh.

Every layer is written as a new run and published only when complete (see
:mod:`sitewise.sources.store`), so readers always see a whole layer: the
previous one until the new one is validated and published.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, functions as F

from sitewise.plans import marts, quality, silver
from sitewise.sources.bronze import load_bronze
from sitewise.sources.store import (VersionedStore, input_signature, list_names, new_run_id, read_text,
                                    write_text)

# Silver tables in build order: parents before the tables that reference them.
SILVER_ORDER = ["stores", "competitors", "products", "crm", "hr", "gis_counties",
                "gis_locations", "economic", "competitor_stores", "pos"]
GOLD_ORDER = ["customer_value", "dim_county", "store_performance", "location_scoring",
              "market_gap", "competitive_intensity", "store_monthly"]

PUBLISHED_SCHEMA = "table_name string, rows_loaded bigint, status string"


def load_silver(spark: SparkSession, bronze_root: str, silver_root: str,
                as_of: dt.date = silver.DEFAULT_AS_OF, bronze_run: str | None = None,
                run_id: str | None = None) -> DataFrame:
    """Rebuild the ten silver tables from the current bronze in one all-or-nothing run.

    All tables share one load timestamp.  Each table is written to the new
    run, then the constraint checks run on the written tables; any violation
    (or a strict cast failure while writing) stops the run before it is
    published, so readers keep the previous silver in full.  A rerun after a
    stop starts a fresh run and publishes the same tables.  All tables are read
    from one bronze run, by default the current one; the manifest names it.
    """
    bronze = VersionedStore(spark, bronze_root, bronze_run).pinned()
    store = VersionedStore(spark, silver_root)
    run_id = run_id or new_run_id()
    load_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    counts = {}
    for table in SILVER_ORDER:
        raw = bronze.read(table)
        job = silver.SILVER_JOBS[table]
        kwargs = {"load_ts": load_ts}
        if table == "products":
            kwargs["as_of"] = as_of
        path = store.write(run_id, table, job(raw, **kwargs))
        counts[table] = spark.read.parquet(path).count()
    written = {t: spark.read.parquet(store.table_path(run_id, t)) for t in SILVER_ORDER}
    checks = quality.validate_constraints(
        written["crm"], written["pos"], written["stores"], written["gis_counties"],
        written["gis_locations"], written["competitors"], written["competitor_stores"])
    broken = checks.filter(F.col("violations") > 0).collect()
    if broken:
        detail = ", ".join(f"{r.table_name}: {r.rule} ({r.violations})" for r in broken)
        raise RuntimeError(f"silver load not published, constraint violations: {detail}")
    store.publish(run_id, {"layer": "silver", "as_of": as_of, "load_timestamp": load_ts,
                           "bronze_run": bronze.run_id, "tables": counts})
    rows = [(t, counts[t], "PUBLISHED") for t in SILVER_ORDER]
    rows.append(("TOTAL", sum(counts.values()), "PUBLISHED"))
    return spark.createDataFrame(rows, PUBLISHED_SCHEMA)


def layer_content(store: VersionedStore) -> dict[str, tuple]:
    """Per published table its row count and two sums over row hashes, which tell any changed row; {} if none is."""
    manifest = store.current()
    if manifest is None:
        return {}
    whole = {}
    for table in manifest["tables"]:
        df = store.read(table)
        row = [F.struct(*df.columns)]
        sums = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)")) for seed in (1, 2)]
        whole[table] = tuple(df.agg(F.count(F.lit(1)), *sums).first())
    return whole


def try_deliveries(spark: SparkSession, source_root: str, deliveries: dict[str, Callable], bronze_root: str,
                   silver_root: str, as_of: dt.date = silver.DEFAULT_AS_OF) -> DataFrame:
    """Load one delivery after the other into silver and report what readers find after each.

    ``deliveries`` gives the table reader (as ``load_bronze`` takes it) of each one
    by name.  A load that fails for any reason is reported as FAILED and the next
    one is tried.  Per delivery: its status, the rows of all published silver tables
    after it, and whether they are row for row those before it.
    """
    store, rows = VersionedStore(spark, silver_root), []
    before = layer_content(store)
    for name, reader in deliveries.items():
        load_bronze(spark, source_root, bronze_root, reader)
        try:
            load_silver(spark, bronze_root, silver_root, as_of)
            status = "PUBLISHED"
        except (RuntimeError, PySparkException, Py4JJavaError):
            status = "FAILED"
        after = layer_content(store)
        rows.append((name, status, sum(found[0] for found in after.values()), after == before))
        before = after
    return spark.createDataFrame(rows, "delivery string, status string, readable_rows bigint, silver_kept boolean")


def refresh_gold(spark: SparkSession, silver_root: str, gold_root: str,
                 as_of: dt.date = silver.DEFAULT_AS_OF, silver_run: str | None = None,
                 run_id: str | None = None) -> DataFrame:
    """Replace the seven gold marts from the current silver, in dependency order.

    Marts that read another mart read it as written (with its declared,
    rounded types).  The new marts are published together at the end.  All
    tables are read from one silver run, by default the one that is current at
    the start, so a load that ends meanwhile changes nothing.
    """
    s = VersionedStore(spark, silver_root, silver_run).pinned()
    store = VersionedStore(spark, gold_root)
    run_id = run_id or new_run_id()
    counts = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        path = store.write(run_id, name, df)
        written = spark.read.parquet(path)
        counts[name] = written.count()
        return written

    pos, crm = s.read("pos"), s.read("crm")
    stores, rivals = s.read("stores"), s.read("competitor_stores")
    cv = write("customer_value", marts.customer_value(pos, crm, as_of))
    dc = write("dim_county", marts.dim_county(s.read("gis_counties"), s.read("economic"),
                                              stores, rivals, cv))
    write("store_performance", marts.store_performance(pos, stores, rivals, cv, as_of))
    write("location_scoring", marts.location_scoring(s.read("gis_locations"), dc, rivals))
    write("market_gap", marts.market_gap(dc, pos))
    write("competitive_intensity", marts.competitive_intensity(dc, rivals, s.read("competitors")))
    write("store_monthly", marts.store_monthly(pos, stores))
    store.publish(run_id, {"layer": "gold", "as_of": as_of, "silver_run": s.run_id, "tables": counts})
    rows = [(m, counts[m], "WRITTEN") for m in GOLD_ORDER]
    return spark.createDataFrame(rows, "mart_name string, rows_written bigint, status string")


def full_refresh(spark: SparkSession, source_root: str, warehouse: str,
                 as_of: dt.date = silver.DEFAULT_AS_OF) -> DataFrame:
    """Raw extracts to bronze, silver and gold in one job that resumes after a stop.

    Each finished stage leaves a record under ``<warehouse>/_jobs/<key>/``, where the
    key identifies the input files and ``as_of``.  The record names the run that the
    stage wrote, and the next stage reads exactly that run.  A restart with the
    same files resumes at the first unfinished stage; a finished one is not
    repeated, but its run is published again if other input came in between.
    A failed stage leaves the outputs of earlier runs readable.
    """
    key = hashlib.sha256(f"{source_root}|{input_signature(spark, source_root)}|{as_of}".encode()).hexdigest()[:16]
    state = f"{warehouse}/_jobs/full_refresh-{key}"
    roots = {layer: f"{warehouse}/{layer}" for layer in ("bronze", "silver", "gold")}
    stages = {
        "bronze": lambda before, run: load_bronze(spark, source_root, roots["bronze"], run_id=run),
        "silver": lambda before, run: load_silver(spark, roots["bronze"], roots["silver"], as_of, before, run),
        "gold": lambda before, run: refresh_gold(spark, roots["silver"], roots["gold"], as_of, before, run),
    }
    rows, before = [], None
    for stage, load in stages.items():
        names = [n for n in list_names(spark, state) if n.startswith(f"{stage}-")]
        record = json.loads(read_text(spark, f"{state}/{names[-1]}")) if names else None
        if not record or not VersionedStore(spark, roots[stage]).make_current(record["run_id"]):
            run = new_run_id()
            manifest = load(before, run).collect()
            total = sum(r[1] for r in manifest if r[0] != "TOTAL")
            record = {"stage": stage, "run_id": run, "rows_written": total}
            write_text(spark, f"{state}/{stage}-{run}.json", json.dumps(record))
        before = record["run_id"]
        rows.append((stage, "DONE", record["rows_written"]))
    return spark.createDataFrame(rows, "stage string, status string, rows_written bigint")
