"""Reports and controls over published layers."""

import pytest
from pyspark.errors import AnalysisException

from sitewise import jobs
from sitewise.plans.published import REPORTS, publish_analysis
from sitewise.sources.store import VersionedStore, new_run_id


def test_reports_come_from_the_published_marts(spark, small):
    written = jobs.publish_reports(spark, small).collect()
    assert {r.report_name for r in written} == {job.__name__ for of_mart in REPORTS.values() for job in of_mart}
    reports = VersionedStore(spark, jobs._area(spark, small, "reports"))
    assert sorted(reports.read("top_counties").collect()) == sorted(jobs.top_counties(spark, small).collect())
    assert all(reports.read(r.report_name).count() == r.rows_written for r in written)

    controls = jobs.reconcile_layers(spark, small).collect()
    assert len(controls) == 4 and all(r.balanced for r in controls)


def test_pinned_store_ignores_later_runs(spark, scratch):
    store = VersionedStore(spark, scratch)

    def publish(n):
        run = new_run_id()
        store.write(run, "t", spark.range(n))
        store.publish(run, {})

    publish(1)
    before = store.pinned()
    publish(2)
    assert (before.read("t").count(), store.read("t").count()) == (1, 2)


def test_analysis_comes_from_one_published_silver(spark, small, scratch):
    written = {r.analysis_name: r.rows_written for r in jobs.publish_analysis(spark, small).collect()}
    tables = VersionedStore(spark, jobs._area(spark, small, "analysis"))
    assert len(written) == 23 and all(tables.read(name).count() == n for name, n in written.items())
    for name in ("roi_potential", "store_map_points", "stable_markets"):
        expected = getattr(jobs, name)(spark, small)
        assert tables.read(name).columns == expected.columns
        assert sorted(map(repr, tables.read(name).collect())) == sorted(map(repr, expected.collect()))

    silver, before = VersionedStore(spark, jobs._area(spark, small, "silver")), tables.current()
    silver.read("stores").limit(2).write.parquet(f"{scratch}/stores")
    with pytest.raises(AnalysisException):
        publish_analysis(spark, silver.root, tables.root, instead={"economic": spark.range(1)})
    assert tables.current() == before
    publish_analysis(spark, silver.root, tables.root, instead={"stores": f"{scratch}/stores", "crm": silver.read("crm").limit(0)})
    assert tables.read("county_master").agg({"own_stores": "sum"}).first()[0] == 2
    assert tables.read("segment_value").count() == 0
