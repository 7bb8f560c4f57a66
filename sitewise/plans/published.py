"""Jobs that read the published layers and never rebuild them: mart reports and reconciliation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sitewise.functions.parse import county_key
from sitewise.plans import analysis as an
from sitewise.plans import mart_queries as mq
from sitewise.plans.marts import ANONYMOUS
from sitewise.plans.silver import DEFAULT_AS_OF
from sitewise.sources.raw import read_table
from sitewise.sources.store import VersionedStore, new_run_id

#: The reports of each mart.
REPORTS = {
    "customer_value": (mq.top_customers, mq.tier_distribution, mq.churn_by_county),
    "dim_county": (mq.top_counties, mq.affluent_uncontested, mq.risky_counties, mq.infrastructure_gaps),
    "store_performance": (mq.most_efficient_stores, mq.underperformers_by_county, mq.format_performance,
                          mq.cannibalization_watchlist, mq.store_openings),
    "location_scoring": (mq.top_sites, mq.quick_wins_by_county, mq.sites_by_format, mq.site_competition_by_county),
    "market_gap": (mq.top_underserved, mq.revenue_opportunity, mq.saturation_by_intensity, mq.expansion_plan),
    "competitive_intensity": (mq.most_competitive, mq.easy_entry, mq.concentration_bands, mq.strategy_summary),
}


def publish_reports(spark: SparkSession, gold_root: str, reports_root: str) -> DataFrame:
    """Write all mart reports from one published gold run and publish them together.

    The run is picked once, so a refresh that ends meanwhile changes nothing.
    Readers of ``reports_root`` see the new reports in place of the old ones
    only when all are written.  Returns one row per report with its row count.
    """
    gold, reports, run_id = VersionedStore(spark, gold_root).pinned(), VersionedStore(spark, reports_root), new_run_id()
    rows = []
    for mart, jobs in REPORTS.items():
        table = gold.read(mart)
        for job in jobs:
            path = reports.write(run_id, job.__name__, job(table))
            rows.append((job.__name__, mart, spark.read.parquet(path).count()))
    reports.publish(run_id, {"layer": "reports", "gold_run": gold.run_id, "tables": {name: n for name, _, n in rows}})
    return spark.createDataFrame(rows, "report_name string, mart_name string, rows_written bigint")


def publish_analysis(spark: SparkSession, silver_root: str, analysis_root: str, as_of: dt.date = DEFAULT_AS_OF,
                     period: tuple[int, int] | None = None, instead: Mapping[str, DataFrame | str] | None = None) -> DataFrame:
    """Write the whole market analysis from one published silver run and publish its tables together.

    ``instead`` names other inputs by silver table: a query's result, the name
    of a stored table or the path of one.  ``period`` is the (year, month) of the monthly
    figures; without it each table takes its own default.  The run is picked
    once, so a load that ends meanwhile changes nothing, and a run that fails
    leaves the earlier tables as they were.  Tables that others build on are
    read back as written, not computed again.  Returns one row per table with its row count.
    """
    instead = instead or {}
    silver = VersionedStore(spark, silver_root)
    if not {"crm", "pos", "stores", "gis_counties", "competitor_stores", "economic"} <= set(instead):
        silver = silver.pinned()
    source = lambda name: read_table(spark, instead[name]) if name in instead else silver.read(name)
    crm, pos, stores, counties, rivals, economic = map(source, ("crm", "pos", "stores", "gis_counties", "competitor_stores", "economic"))
    results, run_id, rows = VersionedStore(spark, analysis_root), new_run_id(), []

    def write(name: str, table: DataFrame) -> DataFrame:
        written = spark.read.schema(table.schema).parquet(results.write(run_id, name, table))
        rows.append((name, written.count()))
        return written

    master = write("county_master", an.county_master(counties, stores, rivals))
    write("with_latest_economic", an.with_latest_economic(master, economic))
    write("county_monthly_sales", an.county_monthly_sales(pos))
    sales = write("period_sales", an.period_sales(pos, period))
    write("demand_gap_score", an.demand_gap_score(master))
    index = write("infrastructure_index", an.infrastructure_index(master, sales))
    write("infrastructure_correlation", an.infrastructure_correlation(index))
    write("revenue_trend", an.revenue_trend(index))
    write("county_retention", an.county_retention(write("segment_value", an.segment_value(crm))))
    write("county_customers", an.county_customers(crm))
    write("recent_store_productivity", an.recent_store_productivity(stores, pos, as_of))
    write("market_saturation", an.market_saturation(stores, rivals))
    resilience = write("economic_resilience", an.economic_resilience(economic))
    roi = write("roi_potential", an.roi_potential(master, sales, an.county_retention(an.segment_value(crm, by_key=True))))
    priority = write("expansion_priority", an.expansion_priority(roi, resilience, index, master))
    write("expansion_tiers", an.expansion_tiers(priority))
    write("stable_markets", an.stable_markets(write("scenario_rankings", an.scenario_rankings(priority))))
    write("market_size", an.market_size(master))
    month = {"period": period} if period else {}
    scores = write("dashboard_scores", an.dashboard_scores(master, economic, pos, an.county_customers(crm, by_key=True), **month))
    write("scenario_haircuts", an.scenario_haircuts(scores))
    write("store_map_points", an.store_map_points(stores, counties, scores))
    results.publish(run_id, {"layer": "analysis", "silver_run": silver.run_id, "replaced": sorted(instead), "tables": dict(rows)})
    return spark.createDataFrame(rows, "analysis_name string, rows_written bigint")


def reconcile_layers(silver: VersionedStore, gold: VersionedStore) -> DataFrame:
    """Account for revenue and customers between silver and gold, one row per control.

    ``explained`` is what a mart leaves out on purpose: sales of unknown
    stores, counties or customers, and customers who never bought.  Sale lines
    are summed to the key of a control before they meet the other table.
    """
    silver, gold = silver.pinned(), gold.pinned()
    pos, crm = silver.read("pos"), silver.read("crm")
    known = crm.filter(F.col("customer_id") != ANONYMOUS)

    def total(df: DataFrame, value: Column) -> Column:
        return df.agg(F.coalesce(F.sum(value), F.lit(0)).cast("decimal(18,2)")).scalar()

    def unmatched(key: Column, other: DataFrame, other_key: Column) -> Column:
        sums = pos.groupBy(key.alias("key")).agg(F.sum("final_price_kes").alias("revenue"))
        return total(sums.join(other.select(other_key.alias("key")), "key", "left_anti"), F.col("revenue"))

    sold, one = total(pos, F.col("final_price_kes")), F.lit(1)
    buyers = pos.select("customer_id").distinct()
    controls = [
        ("store revenue", sold, total(gold.read("store_monthly"), F.col("monthly_revenue")),
         unmatched(F.col("store_id"), silver.read("stores"), F.col("store_id"))),
        ("county revenue", sold, total(gold.read("market_gap"), F.col("current_revenue_kes")),
         unmatched(county_key("store_county"), gold.read("dim_county"), county_key("county_name"))),
        ("customer spend", sold, total(gold.read("customer_value"), F.col("total_spend_kes")),
         unmatched(F.col("customer_id"), known, F.col("customer_id"))),
        ("customers", total(crm, one), total(gold.read("customer_value"), one),
         total(crm.join(buyers, "customer_id", "left_anti"), one)),
    ]
    rows = F.array(*[F.struct(F.lit(name).alias("control"), a.alias("silver_value"), b.alias("gold_value"), c.alias("explained"))
                     for name, a, b, c in controls])
    rest = (F.col("silver_value") - F.col("gold_value") - F.col("explained")).cast("decimal(18,2)")
    return (pos.sparkSession.range(1).select(F.explode(rows).alias("row")).select("row.*")
            .withColumn("unexplained", rest).withColumn("balanced", F.col("unexplained") == 0))
