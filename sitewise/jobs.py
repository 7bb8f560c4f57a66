"""Named jobs over a folder of raw extracts.

Each function takes a SparkSession and the folder holding the raw tables
(``<root>/<table>.parquet``) and returns the job's DataFrame.  They compose
the silver, gold and report functions of :mod:`sitewise.plans`; nothing is
collected to the driver.
"""

from __future__ import annotations

import hashlib
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from sitewise.operators import anonymous
from sitewise.plans import analysis as an
from sitewise.plans import mart_queries as mq
from sitewise.plans import demand, forecasts, marts, openings, operations as ops, pipeline, profit, published, quality as dq, silver
from sitewise.session import checkpoint_dir
from sitewise.sources import bronze as bronze_io
from sitewise.sources import csv_export
from sitewise.sources.raw import RAW_TABLES, read_raw
from sitewise.sources.store import VersionedStore, input_signature, warehouse_dir

AS_OF = silver.DEFAULT_AS_OF


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_raw(spark, root, name)


# ------------------------------------------------------------------ silver jobs

def clean_crm(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_crm(raw(spark, root, "crm"))


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_products(raw(spark, root, "products"), AS_OF)


def clean_hr(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_hr(raw(spark, root, "hr"))


def clean_stores(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_stores(raw(spark, root, "stores"))


def clean_counties(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_counties(raw(spark, root, "gis_counties"))


def clean_locations(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_locations(raw(spark, root, "gis_locations"))


def clean_economic(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_economic(raw(spark, root, "economic"))


def clean_competitors(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_competitors(raw(spark, root, "competitors"))


def clean_competitor_stores(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_competitor_stores(raw(spark, root, "competitor_stores"))


def clean_pos(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_pos(raw(spark, root, "pos"))


# -------------------------------------------------------------------- gold marts

def _lines_once(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Cleaned sale lines written to the checkpoint folder, for jobs that read them several times; all columns by default."""
    checkpoint_dir(spark)
    return clean_pos(spark, root).select(*columns or "*").checkpoint()


VALUE_COLUMNS = ("customer_id", "transaction_id", "transaction_date", "final_price_kes", "discount_kes", "payment_method")


def _county_profile(spark: SparkSession, root: str, pos: DataFrame) -> DataFrame:
    return marts.dim_county(clean_counties(spark, root), clean_economic(spark, root),
                            clean_stores(spark, root), clean_competitor_stores(spark, root),
                            marts.customer_value(pos, clean_crm(spark, root), AS_OF))


def customer_value(spark: SparkSession, root: str) -> DataFrame:
    return marts.customer_value(clean_pos(spark, root), clean_crm(spark, root), AS_OF)


def dim_county(spark: SparkSession, root: str) -> DataFrame:
    return _county_profile(spark, root, clean_pos(spark, root))


def store_performance(spark: SparkSession, root: str) -> DataFrame:
    pos = _lines_once(spark, root, *VALUE_COLUMNS, "store_id", "quantity")
    return marts.store_performance(pos, clean_stores(spark, root), clean_competitor_stores(spark, root),
                                   marts.customer_value(pos, clean_crm(spark, root), AS_OF), AS_OF)


def location_scoring(spark: SparkSession, root: str) -> DataFrame:
    return marts.location_scoring(clean_locations(spark, root), dim_county(spark, root),
                                  clean_competitor_stores(spark, root))


def market_gap(spark: SparkSession, root: str) -> DataFrame:
    pos = _lines_once(spark, root, *VALUE_COLUMNS, "store_county")
    return marts.market_gap(_county_profile(spark, root, pos), pos)


def competitive_intensity(spark: SparkSession, root: str) -> DataFrame:
    return marts.competitive_intensity(dim_county(spark, root),
                                       clean_competitor_stores(spark, root),
                                       clean_competitors(spark, root))


def store_monthly(spark: SparkSession, root: str) -> DataFrame:
    return marts.store_monthly(clean_pos(spark, root), clean_stores(spark, root))


# ------------------------------------------------------------------ mart reports

def top_customers(spark, root):
    return mq.top_customers(customer_value(spark, root))


def tier_distribution(spark, root):
    return mq.tier_distribution(customer_value(spark, root))


def churn_by_county(spark, root):
    return mq.churn_by_county(customer_value(spark, root))


def top_counties(spark, root):
    return mq.top_counties(dim_county(spark, root))


def affluent_uncontested(spark, root):
    return mq.affluent_uncontested(dim_county(spark, root))


def risky_counties(spark, root):
    return mq.risky_counties(dim_county(spark, root))


def infrastructure_gaps(spark, root):
    return mq.infrastructure_gaps(dim_county(spark, root))


def most_efficient_stores(spark, root):
    return mq.most_efficient_stores(store_performance(spark, root))


def underperformers_by_county(spark, root):
    return mq.underperformers_by_county(store_performance(spark, root))


def format_performance(spark, root):
    return mq.format_performance(store_performance(spark, root))


def cannibalization_watchlist(spark, root):
    return mq.cannibalization_watchlist(store_performance(spark, root))


def store_openings(spark, root):
    return mq.store_openings(store_performance(spark, root))


def top_sites(spark, root):
    return mq.top_sites(location_scoring(spark, root))


def quick_wins_by_county(spark, root):
    return mq.quick_wins_by_county(location_scoring(spark, root))


def sites_by_format(spark, root):
    return mq.sites_by_format(location_scoring(spark, root))


def site_competition_by_county(spark, root):
    return mq.site_competition_by_county(location_scoring(spark, root))


def top_underserved(spark, root):
    return mq.top_underserved(market_gap(spark, root))


def revenue_opportunity(spark, root):
    return mq.revenue_opportunity(market_gap(spark, root))


def saturation_by_intensity(spark, root):
    return mq.saturation_by_intensity(market_gap(spark, root))


def expansion_plan(spark, root):
    return mq.expansion_plan(market_gap(spark, root))


def most_competitive(spark, root):
    return mq.most_competitive(competitive_intensity(spark, root))


def easy_entry(spark, root):
    return mq.easy_entry(competitive_intensity(spark, root))


def concentration_bands(spark, root):
    return mq.concentration_bands(competitive_intensity(spark, root))


def strategy_summary(spark, root):
    return mq.strategy_summary(competitive_intensity(spark, root))


# ---------------------------------------------------------------- market analysis


def county_master(spark, root):
    return an.county_master(clean_counties(spark, root), clean_stores(spark, root),
                            clean_competitor_stores(spark, root))


def with_latest_economic(spark, root):
    return an.with_latest_economic(county_master(spark, root), clean_economic(spark, root))


def county_monthly_sales(spark, root):
    return an.county_monthly_sales(clean_pos(spark, root))


def demand_projection(spark, root):
    return an.demand_projection(county_monthly_sales(spark, root))


def purchase_cohorts(spark, root):
    return an.purchase_cohorts(marts.identified_lines(clean_pos(spark, root)))


def period_sales(spark, root):
    return an.period_sales(clean_pos(spark, root))


def demand_gap_score(spark, root):
    return an.demand_gap_score(county_master(spark, root))


def infrastructure_index(spark, root):
    return an.infrastructure_index(county_master(spark, root), period_sales(spark, root))


def infrastructure_correlation(spark, root):
    return an.infrastructure_correlation(infrastructure_index(spark, root))


def revenue_trend(spark, root):
    return an.revenue_trend(infrastructure_index(spark, root))


def segment_value(spark, root):
    return an.segment_value(clean_crm(spark, root))


def county_retention(spark, root):
    return an.county_retention(segment_value(spark, root))


def county_customers(spark, root):
    return an.county_customers(clean_crm(spark, root))


def recent_store_productivity(spark, root):
    return an.recent_store_productivity(clean_stores(spark, root), clean_pos(spark, root), AS_OF)


def market_saturation(spark, root):
    return an.market_saturation(clean_stores(spark, root), clean_competitor_stores(spark, root))


def economic_resilience(spark, root):
    return an.economic_resilience(clean_economic(spark, root))


def roi_potential(spark, root):
    retention = an.county_retention(an.segment_value(clean_crm(spark, root), by_key=True))
    return an.roi_potential(county_master(spark, root), period_sales(spark, root), retention)


def expansion_priority(spark, root):
    return an.expansion_priority(roi_potential(spark, root), economic_resilience(spark, root),
                                 infrastructure_index(spark, root), county_master(spark, root))


def expansion_tiers(spark, root):
    return an.expansion_tiers(expansion_priority(spark, root))


def scenario_rankings(spark, root):
    return an.scenario_rankings(expansion_priority(spark, root))


def custom_scenarios(spark, root):
    """Ranks under all combinations of full value and 5, 10 and 15% less of each factor."""
    return an.scenario_ranks(expansion_priority(spark, root), list(product((1, 0.95, 0.90, 0.85), repeat=3)))


def stable_markets(spark, root):
    return an.stable_markets(scenario_rankings(spark, root))


def market_size(spark, root):
    return an.market_size(county_master(spark, root))


def dashboard_scores(spark, root):
    return an.dashboard_scores(county_master(spark, root), clean_economic(spark, root),
                               clean_pos(spark, root),
                               an.county_customers(clean_crm(spark, root), by_key=True))


def scenario_haircuts(spark, root):
    return an.scenario_haircuts(dashboard_scores(spark, root))


def store_map_points(spark, root):
    return an.store_map_points(clean_stores(spark, root), clean_counties(spark, root),
                               dashboard_scores(spark, root))


def expansion_shortlist(spark, root):
    return an.expansion_shortlist(clean_counties(spark, root), clean_stores(spark, root),
                                  clean_competitor_stores(spark, root), clean_pos(spark, root),
                                  clean_crm(spark, root), clean_economic(spark, root))


def churn_forecast(spark, root):
    return forecasts.churn_forecast(clean_pos(spark, root), AS_OF)


def site_revenue(spark, root):
    return forecasts.site_revenue(clean_locations(spark, root), clean_stores(spark, root), clean_counties(spark, root),
                                  clean_competitor_stores(spark, root), clean_pos(spark, root))


def ranking_backtest(spark, root):
    return forecasts.ranking_backtest(raw(spark, root, "pos"), clean_counties(spark, root), clean_stores(spark, root),
                                      clean_competitor_stores(spark, root), clean_crm(spark, root), clean_economic(spark, root))


def opening_plan(spark, root):
    """Sites for the new stores each county needs, from the marts as written; sale lines are cleaned once."""
    pos = _lines_once(spark, root, *VALUE_COLUMNS, "store_id", "store_county")
    counties, rivals = _county_profile(spark, root, pos).checkpoint(), clean_competitor_stores(spark, root)
    shortlist = an.expansion_shortlist(clean_counties(spark, root), clean_stores(spark, root), rivals, pos,
                                       clean_crm(spark, root), clean_economic(spark, root))
    return openings.opening_plan(marts.market_gap(counties, pos),
                                 marts.location_scoring(clean_locations(spark, root), counties, rivals), shortlist)


def shopping_flows(spark, root):
    return demand.shopping_flows(clean_pos(spark, root), clean_crm(spark, root))


def closure_impact(spark, root):
    """Spending by customer and store feeds five sums, so the few columns it needs are cleaned once."""
    checkpoint_dir(spark)
    return demand.closure_impact(clean_pos(spark, root).select("store_id", "customer_id", "final_price_kes").checkpoint())


def indicator_correlations(spark, root):
    return demand.indicator_correlations(raw(spark, root, "economic"), clean_pos(spark, root))


def store_profit(spark, root):
    """The needed columns of the sale lines are cleaned once and written, as three sums read them."""
    checkpoint_dir(spark)
    lines = clean_pos(spark, root).select("store_id", "transaction_date", "product_id", "quantity", "final_price_kes").checkpoint()
    return profit.store_profit(lines, clean_stores(spark, root), clean_products(spark, root), clean_hr(spark, root),
                               clean_counties(spark, root))


# ------------------------------------------------------------ operational reports

def active_roster(spark, root):
    return ops.active_roster(clean_hr(spark, root), AS_OF)


def staff_roster(spark, root):
    return ops.staff_roster(clean_hr(spark, root), AS_OF)


def labour_productivity(spark, root):
    return ops.labour_productivity(clean_pos(spark, root), raw(spark, root, "employee_shifts"))


def shift_coverage(spark, root):
    return ops.shift_coverage(active_roster(spark, root))


def cashier_performance(spark, root):
    return ops.cashier_performance(clean_pos(spark, root))


def cashier_utilization(spark, root):
    return ops.cashier_utilization(clean_pos(spark, root), active_roster(spark, root))


def category_sales(spark, root):
    return ops.category_sales(clean_pos(spark, root))


def best_sellers(spark, root):
    return ops.best_sellers(clean_pos(spark, root), clean_products(spark, root))


def value_shares(spark, root):
    return ops.payment_shares(clean_pos(spark, root))


def hourly_traffic(spark, root):
    return ops.hourly_traffic(raw(spark, root, "pos"))


def basket_kpis(spark, root):
    return ops.basket_kpis(clean_pos(spark, root))


def catalog_coverage(spark, root):
    return ops.catalog_coverage(clean_products(spark, root), clean_pos(spark, root))


def category_pricing(spark, root):
    return ops.category_pricing(clean_products(spark, root))


def inventory_summary(spark, root):
    return ops.inventory_summary(clean_products(spark, root))


def employee_workload(spark, root):
    return ops.employee_workload(raw(spark, root, "employee_shifts"))


def staffing_summary(spark, root):
    return ops.staffing_summary(clean_hr(spark, root))


# ---------------------------------------------------------------- data quality

def check_duplicates(spark, root):
    return dq.check_duplicates(raw(spark, root, "crm"))


def check_contact_completeness(spark, root):
    return dq.check_contact_completeness(raw(spark, root, "crm"))


def check_customer_dates(spark, root):
    return dq.check_customer_dates(raw(spark, root, "crm"), AS_OF)


def check_financials(spark, root):
    return dq.check_financials(raw(spark, root, "pos"))


def check_transaction_dates(spark, root):
    return dq.check_transaction_dates(raw(spark, root, "pos"), AS_OF)


def check_product_fields(spark, root):
    return dq.check_product_fields(raw(spark, root, "pos"))


def check_coordinates(spark, root):
    return dq.check_coordinates(raw(spark, root, "gis_locations"))


def check_demographics(spark, root):
    return dq.check_demographics(raw(spark, root, "gis_counties"))


def check_time_series(spark, root):
    return dq.check_time_series(raw(spark, root, "economic"))


def check_indicator_ranges(spark, root):
    return dq.check_indicator_ranges(raw(spark, root, "economic"))


def check_competitor_revenue(spark, root):
    return dq.check_competitor_revenue(raw(spark, root, "competitor_stores"))


def check_competitor_profiles(spark, root):
    return dq.check_competitor_profiles(raw(spark, root, "competitors"))


def check_market_coverage(spark, root):
    return dq.check_market_coverage(raw(spark, root, "crm"), raw(spark, root, "stores"),
                                    raw(spark, root, "competitor_stores"))


def check_store_references(spark, root):
    return dq.check_store_references(raw(spark, root, "pos"), raw(spark, root, "stores"))


def quality_scorecard(spark, root):
    return dq.quality_scorecard(raw(spark, root, "crm"), raw(spark, root, "pos"),
                                raw(spark, root, "gis_locations"))


def rank_actions(spark, root):
    return dq.rank_actions(dq.findings_from_scorecard(
        raw(spark, root, "crm"), raw(spark, root, "pos"), raw(spark, root, "gis_locations")))


def quality_kpis(spark, root):
    return dq.quality_kpis(raw(spark, root, "crm"), raw(spark, root, "pos"),
                           raw(spark, root, "gis_locations"), raw(spark, root, "economic"))


def validate_constraints(spark, root):
    return dq.validate_constraints(clean_crm(spark, root), clean_pos(spark, root),
                                   clean_stores(spark, root), clean_counties(spark, root),
                                   clean_locations(spark, root), clean_competitors(spark, root),
                                   clean_competitor_stores(spark, root))


def unparseable_rows(spark, root):
    return dq.unparseable_rows(raw(spark, root, "products"))


def profile_formats(spark, root):
    return dq.profile_formats(raw(spark, root, "hr"))


def duplicate_keys(spark, root):
    return dq.duplicate_keys({"hr": (raw(spark, root, "hr"), "employee_id"),
                              "crm": (raw(spark, root, "crm"), "customer_id"),
                              "pos": (raw(spark, root, "pos"), "line_item_id")})


def sentinel_share(spark, root):
    return dq.sentinel_share(raw(spark, root, "pos"))


def key_match_rate(spark, root):
    pos, hr = raw(spark, root, "pos"), raw(spark, root, "hr")
    shifts = raw(spark, root, "employee_shifts")
    return dq.key_match_rate([
        ("pos.staff_id -> hr.employee_id", pos, "staff_id", hr, "employee_id", 95),
        ("pos.product_id -> products.product_id", pos, "product_id",
         raw(spark, root, "products"), "product_id", 98),
        ("employee_shifts.employee_id -> hr.employee_id", shifts, "employee_id", hr,
         "employee_id", 95),
        ("employee_shifts.store_id -> stores.store_id", shifts, "store_id",
         raw(spark, root, "stores"), "store_id", 95)])


def id_format_compliance(spark, root):
    return dq.id_format_compliance(raw(spark, root, "pos"))


def defect_census(spark, root):
    return dq.defect_census(raw(spark, root, "pos"))


# ------------------------------------------------------- loads, exports, repairs

def _area(spark, root: str, name: str) -> str:
    """The lasting folder of this input path and job family in the warehouse."""
    return f"{warehouse_dir(spark)}/{hashlib.sha256(root.encode()).hexdigest()[:12]}/{name}"


def _tables(spark, root):
    return {t: raw(spark, root, t) for t in RAW_TABLES}


def load_bronze(spark, root):
    return bronze_io.load_bronze(spark, root, _area(spark, root, "bronze"))


def _fresh_bronze(spark, root) -> VersionedStore:
    """The published bronze, loaded anew if the input files have changed since."""
    bronze = VersionedStore(spark, _area(spark, root, "bronze"))
    manifest = bronze.current()
    if manifest is None or manifest["input"] != input_signature(spark, root):
        load_bronze(spark, root)
    return bronze.pinned()


def load_silver(spark, root):
    bronze = _fresh_bronze(spark, root)
    return pipeline.load_silver(spark, bronze.root, _area(spark, root, "silver"), AS_OF, bronze.run_id)


def refresh_gold(spark, root):
    """Gold from silver as published, which is loaded first if the input files have changed since."""
    found, bronze = VersionedStore(spark, _area(spark, root, "silver")), _fresh_bronze(spark, root)
    manifest = found.current()
    if manifest is None or manifest["bronze_run"] != bronze.run_id:
        load_silver(spark, root)
    found = found.pinned()
    return pipeline.refresh_gold(spark, found.root, _area(spark, root, "gold"), AS_OF, found.run_id)


def _published_gold(spark, root) -> VersionedStore:
    """Gold as published last; built only if there is none."""
    found = VersionedStore(spark, _area(spark, root, "gold"))
    if found.current() is None:
        refresh_gold(spark, root)
    return found.pinned()


def publish_reports(spark, root):
    return published.publish_reports(spark, _published_gold(spark, root).root, _area(spark, root, "reports"))


def publish_analysis(spark, root):
    """The market analysis from silver as published last; silver is loaded only if there is none."""
    found = VersionedStore(spark, _area(spark, root, "silver"))
    if found.current() is None:
        load_silver(spark, root)
    return published.publish_analysis(spark, found.root, _area(spark, root, "analysis"), AS_OF)


def reconcile_layers(spark, root):
    """Account for the published gold against the silver run that it was made from."""
    gold = _published_gold(spark, root)
    made_from = gold.current()["silver_run"]
    return published.reconcile_layers(VersionedStore(spark, _area(spark, root, "silver"), made_from), gold)


def full_refresh(spark, root):
    return pipeline.full_refresh(spark, root, _area(spark, root, "full_refresh"), AS_OF)


def load_summary(spark, root):
    return bronze_io.load_summary(_tables(spark, root))


def profile_layer(spark, root):
    return bronze_io.profile_layer(_tables(spark, root))


def export_csv(spark, root):
    path = _area(spark, root, "exports/pos")
    csv_export.export_csv(raw(spark, root, "pos"), path)
    return csv_export.read_export(spark, path)


def cap_anonymous_share(spark, root):
    return anonymous.cap_anonymous_share(_lines_once(spark, root))
