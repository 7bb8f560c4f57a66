"""Reports over the gold marts: top-k lists, filters and per-group summaries.

The marts hold one row per customer, county, store or site; these reports
filter and summarise them.  Top-k reports rank with a total order (ties
broken by the mart key) so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sitewise.operators.ranking import top_k

TIER_ORDER = {"Platinum": 1, "Gold": 2, "Silver": 3, "Bronze": 4}


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


# ---------------------------------------------------------------- customer value

def top_customers(cv: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the greatest value score (ties by customer id)."""
    ranked = top_k(cv, k, [F.col("customer_value_score").desc(), F.col("customer_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "customer_id", "primary_county",
                         "value_tier", "customer_value_score", "total_spend_kes",
                         "total_transactions")


def tier_distribution(cv: DataFrame) -> DataFrame:
    """Customers per county and value tier, tiers in Platinum-to-Bronze order."""
    order = F.create_map(*[x for kv in TIER_ORDER.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return (cv.groupBy("primary_county", "value_tier").agg(F.count(F.lit(1)).alias("customer_count"))
            .select("primary_county", "value_tier",
                    order[F.col("value_tier")].cast("int").alias("tier_order"), "customer_count")
            .orderBy(F.col("primary_county").asc_nulls_first(), "tier_order"))


def churn_by_county(cv: DataFrame, min_at_risk: int = 10) -> DataFrame:
    """Counties with more than ``min_at_risk`` churn-risk customers, with their mean score."""
    return (cv.groupBy("primary_county").agg(
        F.count(F.lit(1)).alias("total_customers"),
        _count_if(F.col("churn_risk_flag")).alias("at_risk_customers"),
        F.avg(F.col("customer_value_score").cast("double")).alias("avg_value_score"))
        .filter(F.col("at_risk_customers") > min_at_risk))


# -------------------------------------------------------------------- dim county

def top_counties(dc: DataFrame, k: int = 10) -> DataFrame:
    """The k counties with the greatest final location score (nulls last)."""
    ranked = top_k(dc, k, [F.col("final_location_score").desc_nulls_last(),
                           F.col("county_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "county_id", "county_name",
                         "final_location_score", "expansion_priority", "store_count")


def affluent_uncontested(dc: DataFrame, min_income: float = 100000, max_rivals: int = 5) -> DataFrame:
    """Counties with income above ``min_income`` and fewer than ``max_rivals`` rival stores."""
    return (dc.filter((F.col("avg_household_income_kes") > min_income)
                      & (F.col("competitor_density") < max_rivals))
            .select("county_id", "county_name", "avg_household_income_kes",
                    "competitor_density", "store_count")
            .orderBy(F.col("avg_household_income_kes").desc(), "county_id"))


def risky_counties(dc: DataFrame) -> DataFrame:
    """Counties flagged for economic risk, highest latest inflation first."""
    return (dc.filter(F.col("risk_flag"))
            .select("county_id", "county_name", "latest_inflation_rate",
                    "latest_unemployment_rate", "risk_flag")
            .orderBy(F.col("latest_inflation_rate").desc_nulls_last(), "county_id"))


def infrastructure_gaps(dc: DataFrame, threshold: float = 50) -> DataFrame:
    """Counties with an infrastructure score below ``threshold``, worst first."""
    return (dc.filter(F.col("infrastructure_score") < threshold)
            .select("county_id", "county_name", "infrastructure_score",
                    "road_infrastructure_score", "internet_penetration", "public_transport_score")
            .orderBy("infrastructure_score", "county_id"))


# ------------------------------------------------------------- store performance

def most_efficient_stores(sp: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the greatest efficiency score."""
    ranked = top_k(sp, k, [F.col("efficiency_score").desc_nulls_last(), F.col("store_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "store_id", "store_name", "county",
                         "revenue_per_sqm", "efficiency_score", "total_revenue_kes")


def underperformers_by_county(sp: DataFrame) -> DataFrame:
    """Per county, stores and underperforming stores, where any underperform."""
    return (sp.groupBy("county").agg(
        F.count(F.lit(1)).alias("total_stores"),
        _count_if(F.col("underperforming_flag")).alias("underperforming_stores"))
        .filter(F.col("underperforming_stores") > 0))


def format_performance(sp: DataFrame) -> DataFrame:
    """Mean revenue per square metre, mean efficiency and store count per format."""
    return (sp.groupBy("store_format").agg(
        F.avg(F.col("revenue_per_sqm").cast("double")).alias("avg_revenue_per_sqm"),
        F.avg(F.col("efficiency_score").cast("double")).alias("avg_efficiency"),
        F.count(F.lit(1)).alias("store_count"))
        .orderBy(F.col("avg_revenue_per_sqm").desc_nulls_last(), "store_format"))


def cannibalization_watchlist(sp: DataFrame) -> DataFrame:
    """Stores at cannibalization risk, by county then gap to the county average."""
    return (sp.filter(F.col("cannibalization_risk"))
            .select("store_id", "county", "store_name", "competitors_in_county",
                    "vs_county_average")
            .orderBy("county", "vs_county_average", "store_id"))


def store_openings(sp: DataFrame) -> DataFrame:
    """Opening dates and first-sale estimates, newest first."""
    return (sp.filter(F.col("opening_date").isNotNull())
            .select("store_id", "store_name", "county", "opening_date",
                    F.date_add("opening_date", 2).alias("first_transaction_estimate"),
                    "total_revenue_kes", "revenue_per_sqm")
            .orderBy(F.col("opening_date").desc(), "store_id"))


# -------------------------------------------------------------- location scoring

def top_sites(ls: DataFrame, k: int = 10) -> DataFrame:
    """The k best sites among those recommended (may be empty)."""
    rec = ls.filter(F.col("recommendation") == "Recommended")
    ranked = top_k(rec, k, [F.col("overall_location_score").desc_nulls_last(),
                            F.col("location_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "location_id", "site_name", "county",
                         "overall_location_score", "recommendation",
                         "estimated_monthly_potential_kes")


def quick_wins_by_county(ls: DataFrame) -> DataFrame:
    """Per county, sites and quick wins, where any quick win exists."""
    return (ls.groupBy("county").agg(F.count(F.lit(1)).alias("total_locations"),
                                     _count_if(F.col("quick_win_flag")).alias("quick_wins"))
            .filter(F.col("quick_wins") > 0))


def sites_by_format(ls: DataFrame) -> DataFrame:
    """Mean score, count and mean potential of recommended sites per suggested format."""
    return (ls.filter(F.col("recommendation") == "Recommended")
            .groupBy("suggested_store_format").agg(
                F.avg(F.col("overall_location_score").cast("double")).alias("avg_score"),
                F.count(F.lit(1)).alias("location_count"),
                F.avg(F.col("estimated_monthly_potential_kes").cast("double")).alias("avg_potential"))
            .orderBy(F.col("avg_score").desc_nulls_last(), "suggested_store_format"))


def site_competition_by_county(ls: DataFrame) -> DataFrame:
    """Mean competition score, sites and recommended sites per county."""
    return (ls.groupBy("county").agg(
        F.avg(F.col("competition_score").cast("double")).alias("avg_competition_score"),
        F.count(F.lit(1)).alias("locations"),
        _count_if(F.col("recommendation") == "Recommended").alias("recommended_locations"))
        .orderBy(F.col("avg_competition_score").desc_nulls_last(), "county"))


# -------------------------------------------------------------------- market gap

def top_underserved(mg: DataFrame, k: int = 10) -> DataFrame:
    """The k underserved counties with the greatest opportunity score."""
    ranked = top_k(mg.filter(F.col("underserved_flag")), k,
                   [F.col("opportunity_score").desc_nulls_last(), F.col("county_name").asc()])
    return ranked.select(F.col("rank").cast("int"), "county_name", "opportunity_score",
                         "recommended_action", "estimated_new_stores_needed",
                         "revenue_opportunity_kes")


def revenue_opportunity(mg: DataFrame) -> DataFrame:
    """Counties with positive revenue opportunity, as a share of market potential."""
    pct = F.try_divide(F.lit(100.0) * F.col("revenue_opportunity_kes").cast("double"),
                       F.nullif(F.col("estimated_market_potential_kes").cast("double"), F.lit(0.0)))
    return (mg.filter(F.col("revenue_opportunity_kes") > 0)
            .select("county_name", "current_revenue_kes", "estimated_market_potential_kes",
                    "revenue_opportunity_kes", pct.alias("opportunity_percentage"))
            .orderBy(F.col("revenue_opportunity_kes").desc(), "county_name"))


def saturation_by_intensity(mg: DataFrame) -> DataFrame:
    """Mean saturation, counties and overserved counties per competitive intensity level."""
    return (mg.groupBy("competitive_intensity").agg(
        F.avg(F.col("market_saturation").cast("double")).alias("avg_saturation"),
        F.count(F.lit(1)).alias("county_count"),
        _count_if(F.col("overserved_flag")).alias("overserved_counties"))
        .orderBy(F.col("avg_saturation").desc(), "competitive_intensity"))


def expansion_plan(mg: DataFrame) -> DataFrame:
    """Counties, stores needed and revenue opportunity per recommended action."""
    return (mg.groupBy("recommended_action").agg(
        F.count(F.lit(1)).alias("county_count"),
        F.sum("estimated_new_stores_needed").cast("bigint").alias("total_new_stores_needed"),
        F.sum("revenue_opportunity_kes").cast("decimal(28,2)").alias("total_revenue_opportunity"))
        .orderBy(F.col("total_revenue_opportunity").desc(), "recommended_action"))


# --------------------------------------------------------- competitive intensity

def most_competitive(ci: DataFrame, k: int = 10) -> DataFrame:
    """The k counties with the greatest competitive intensity."""
    ranked = top_k(ci, k, [F.col("competitive_intensity_score").desc_nulls_last(),
                           F.col("county_name").asc()])
    return ranked.select(F.col("rank").cast("int"), "county_name", "competitive_intensity_level",
                         "competitive_intensity_score", "market_share_percentage", "total_stores")


def easy_entry(ci: DataFrame) -> DataFrame:
    """Underserved or low-intensity counties, lowest entry barrier first."""
    return (ci.filter(F.col("underserved_market_flag")
                      | (F.col("competitive_intensity_level") == "Low"))
            .select("county_name", "competitive_intensity_level", "entry_barrier_score", "population")
            .orderBy("entry_barrier_score", "county_name"))


def concentration_bands(ci: DataFrame) -> DataFrame:
    """County count and mean own share per market concentration band."""
    hhi = F.col("herfindahl_index")
    band = (F.when(hhi > 0.6, "Highly Concentrated").when(hhi > 0.4, "Moderately Concentrated")
             .when(hhi > 0.2, "Somewhat Concentrated").otherwise("Fragmented"))
    return (ci.groupBy(band.alias("concentration_level")).agg(
        F.count(F.lit(1)).alias("county_count"),
        F.avg(F.col("market_share_percentage").cast("double")).alias("avg_market_share"))
        .orderBy(F.col("avg_market_share").desc_nulls_last(), "concentration_level"))


def strategy_summary(ci: DataFrame) -> DataFrame:
    """County count, mean intensity and mean share per recommended strategy."""
    return (ci.groupBy("recommended_strategy").agg(
        F.count(F.lit(1)).alias("county_count"),
        F.avg(F.col("competitive_intensity_score").cast("double")).alias("avg_intensity"),
        F.avg(F.col("market_share_percentage").cast("double")).alias("avg_market_share"))
        .orderBy(F.col("county_count").desc(), "recommended_strategy"))
