"""Gold marts: customer value, county profile, store performance, site scoring,
market gaps, competitive intensity and monthly store sales.

Each mart is a function of silver DataFrames.  Scores are computed on
unrounded values and rounded to the declared column types only on output;
marts that read another mart read it as written (rounded).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, functions as F

from sitewise.functions.parse import county_key
from sitewise.operators.ranking import exact_ntiles
from sitewise.session import checkpoint_dir
from sitewise.plans.silver import DEFAULT_AS_OF

ANONYMOUS = "ANONYMOUS"


def dec(value: str) -> Column:
    """An exact decimal literal (a Python float literal would make the arithmetic double)."""
    return F.lit(Decimal(value))


def _ratio(cond: Column) -> Column:
    """Share of rows where ``cond`` holds (null counts as not holding)."""
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def _div0(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num, den), F.lit(0))


def _int_mean(values: Column) -> Column:
    """Integer mean truncated toward zero (sum div count), as integer averages are reported."""
    return F.try_divide(F.sum(values), F.count(values)).cast("bigint")


def identified_lines(pos: DataFrame) -> DataFrame:
    """Sale lines with a real customer (neither null nor the anonymous sentinel)."""
    return pos.filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != ANONYMOUS))


# ----------------------------------------------------------------- customer value

def customer_value(pos: DataFrame, crm: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                   best_tile: int = 1) -> DataFrame:
    """Recency, frequency and spend quintiles, value score, tier and churn flags per customer.

    Sales are aggregated per customer before meeting the customer table, so
    the join is one row per customer on each side.  The quintiles are exact
    NTILE(5) values over all customers, computed without a single-partition
    window.  With ``best_tile=1`` (default) the best customers land in tile 1,
    so the score and tier favour the weakest customers; ``best_tile=5``
    reverses the ordering so that 5 is best.
    """
    if best_tile not in (1, 5):
        raise ValueError("best_tile must be 1 or 5")
    sales = identified_lines(pos).groupBy("customer_id").agg(
        F.countDistinct("transaction_id").alias("total_transactions"),
        F.sum("final_price_kes").alias("total_spend_kes"),
        F.avg("final_price_kes").alias("avg_line_value"),
        F.max("transaction_date").alias("last_purchase"),
        _ratio(F.col("payment_method") == "M-Pesa").alias("mpesa_ratio"),
        _ratio(F.col("payment_method") == "Cash").alias("cash_ratio"),
        _ratio(F.col("payment_method") == "Card").alias("card_ratio"),
        _ratio(F.col("discount_kes") > 0).alias("discounted_share"))
    people = crm.select("customer_id", F.col("county").alias("primary_county"),
                        "customer_segment", "preferred_store_format", "registration_date",
                        "lifetime_value_kes", "purchase_frequency_monthly", "feedback_score")
    as_of_lit = F.lit(as_of).cast("date")
    df = sales.join(people, "customer_id", "inner").withColumn(
        "days_since_last_purchase", F.datediff(as_of_lit, F.col("last_purchase")))
    # One row per customer, read by the ranking and by the result: written once
    # to the checkpoint folder so the sale lines are aggregated once.
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    # The first tile goes to the smallest values: recent, frequent and high spending if 1 is best.
    sign = F.lit(1 if best_tile == 1 else -1)
    # An unknown spend ranks below every known one.
    spend = F.coalesce("total_spend_kes", F.lit(Decimal(-10 ** 20)))
    df = exact_ntiles(df, 5, {
        "recency_score": sign * F.col("days_since_last_purchase"), "frequency_score": -sign * F.col("total_transactions"),
        "monetary_score": -sign * spend}, "customer_id", descending_key=best_tile == 5)
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    rfm = r + f + m
    tier = (F.when(rfm >= 13, "Platinum").when(rfm >= 10, "Gold")
             .when(rfm >= 7, "Silver").otherwise("Bronze"))
    tenure = (12 * (F.year(as_of_lit) - F.year("registration_date"))
              + (F.month(as_of_lit) - F.month("registration_date")))
    return df.select(
        "customer_id", "primary_county", "customer_segment", "preferred_store_format",
        "registration_date",
        F.col("total_spend_kes").cast("decimal(18,2)").alias("total_spend_kes"),
        F.col("avg_line_value").cast("decimal(18,2)").alias("avg_transaction_value_kes"),
        F.col("lifetime_value_kes").cast("decimal(18,2)").alias("lifetime_value_kes"),
        F.col("total_transactions").cast("int").alias("total_transactions"),
        F.col("purchase_frequency_monthly").cast("decimal(10,2)").alias("purchase_frequency_monthly"),
        F.col("days_since_last_purchase").cast("int").alias("days_since_last_purchase"),
        tenure.cast("int").alias("customer_tenure_months"),
        F.col("feedback_score").cast("decimal(5,2)").alias("feedback_score"),
        F.col("mpesa_ratio").cast("decimal(5,2)").alias("mpesa_ratio"),
        F.col("cash_ratio").cast("decimal(5,2)").alias("cash_ratio"),
        F.col("card_ratio").cast("decimal(5,2)").alias("card_ratio"),
        r.alias("recency_score"), f.alias("frequency_score"), m.alias("monetary_score"),
        (F.lit(20) * (dec("0.3") * r + dec("0.3") * f + dec("0.4") * m))
        .cast("decimal(5,2)").alias("customer_value_score"),
        tier.alias("value_tier"),
        (F.col("days_since_last_purchase") > 90).alias("churn_risk_flag"),
        ((m >= 4) & (f >= 4)).alias("high_value_flag"),
        (F.col("discounted_share") > 0.5).alias("discount_sensitive_flag"),
        tier.isin("Platinum", "Gold").alias("premium_customer_flag"))


# --------------------------------------------------------------------- dim county

def latest_economic_per_county(economic: DataFrame) -> DataFrame:
    """Each county's economic row with the greatest year_month (key ``ckey``)."""
    w = Window.partitionBy("ckey").orderBy(
        F.col("year_month").desc_nulls_last(), F.col("inflation_rate").desc_nulls_last(),
        F.col("unemployment_rate").desc_nulls_last(), F.col("gdp_growth_rate").desc_nulls_last(),
        F.col("retail_sales_index").desc_nulls_last())
    return (economic.filter(F.col("county").isNotNull())
            .withColumn("ckey", county_key("county"))
            .withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("ckey",
                    F.col("unemployment_rate").alias("latest_unemployment_rate"),
                    F.col("inflation_rate").alias("latest_inflation_rate"),
                    F.col("gdp_growth_rate").alias("latest_gdp_growth_rate"),
                    F.col("retail_sales_index").alias("latest_retail_sales_index")))


def dim_county(counties: DataFrame, economic: DataFrame, stores: DataFrame,
               competitor_stores: DataFrame, cv: DataFrame) -> DataFrame:
    """County profile with demand, economy, competition and composite expansion scores.

    Every input is reduced to one row per county key before the joins, so the
    joins are between county-sized tables.
    """
    demand = (cv.withColumn("ckey", county_key("primary_county")).groupBy("ckey").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.avg("customer_value_score").alias("avg_customer_value_score"),
        _ratio(F.col("value_tier").isin("Platinum", "Gold")).alias("high_value_customer_ratio"),
        _ratio(F.col("churn_risk_flag")).alias("churn_risk_ratio")))
    own = (stores.withColumn("ckey", county_key("county")).groupBy("ckey")
           .agg(F.countDistinct("store_id").alias("store_count")))
    rivals = (competitor_stores.withColumn("ckey", county_key("county")).groupBy("ckey")
              .agg(F.count(F.lit(1)).alias("competitor_density")))
    latest = latest_economic_per_county(economic)
    df = (counties.withColumn("ckey", county_key("county_name"))
          .join(demand, "ckey", "left").join(own, "ckey", "left")
          .join(rivals, "ckey", "left").join(latest, "ckey", "left"))
    zero = F.lit(0)
    total_customers = F.coalesce("total_customers", zero)
    avg_score = F.coalesce("avg_customer_value_score", zero)
    hv_ratio = F.coalesce("high_value_customer_ratio", zero)
    churn = F.coalesce("churn_risk_ratio", zero)
    n_stores = F.coalesce("store_count", zero)
    n_rivals = F.coalesce("competitor_density", zero)
    pop = F.col("population_2023")
    store_density = _div0(F.lit(100000) * n_stores, pop)
    saturation = _div0(n_rivals, n_stores)
    infra = F.lit(10) * (dec("0.4") * F.col("road_infrastructure_score")
                         + dec("0.3") * F.col("internet_penetration")
                         + dec("0.3") * F.col("public_transport_score"))
    attract = dec("0.25") * (F.col("population_density_psqkm") / F.lit(50)
                             + F.col("urbanization_rate")
                             + F.least(F.col("avg_household_income_kes") / F.lit(2000), F.lit(100))
                             + avg_score)
    ready = dec("0.6") * infra + dec("0.4") * F.col("urbanization_rate")
    risk = (F.col("latest_inflation_rate") + dec("0.6") * F.col("latest_unemployment_rate")
            + F.lit(20) * churn)
    final = dec("0.4") * attract + dec("0.4") * ready - dec("0.2") * risk
    priority = F.when(attract > 70, "High").when(attract >= 40, "Medium").otherwise("Low")
    premium = ((F.col("avg_household_income_kes") >= 80000) & (hv_ratio >= 0.25)
               & (saturation < 3))
    risk_flag = F.coalesce((F.col("latest_inflation_rate") > 10)
                           | (F.col("latest_unemployment_rate") > 12), F.lit(False))
    return df.select(
        "county_id", "county_name", F.col("population_2023").cast("int"),
        F.col("population_density_psqkm").cast("decimal(10,2)").alias("population_density_psqkm"),
        F.col("urbanization_rate").cast("decimal(5,2)"),
        F.col("poverty_rate").cast("decimal(5,2)"),
        F.col("literacy_rate").cast("decimal(5,2)"),
        F.col("avg_household_income_kes").cast("decimal(12,2)"),
        F.col("latest_unemployment_rate").cast("decimal(5,2)"),
        F.col("latest_inflation_rate").cast("decimal(5,2)"),
        F.col("latest_gdp_growth_rate").cast("decimal(5,2)"),
        F.col("latest_retail_sales_index").cast("decimal(5,2)"),
        F.col("road_infrastructure_score").cast("decimal(5,2)"),
        F.col("internet_penetration").cast("decimal(5,2)"),
        F.col("public_transport_score").cast("decimal(5,2)"),
        F.col("commercial_rent_kes_psqm").cast("decimal(10,2)"),
        F.col("business_registration_days").cast("int"),
        F.col("security_index").cast("decimal(5,2)"),
        total_customers.cast("int").alias("total_customers"),
        avg_score.cast("decimal(5,2)").alias("avg_customer_value_score"),
        hv_ratio.cast("decimal(5,2)").alias("high_value_customer_ratio"),
        churn.cast("decimal(5,2)").alias("churn_risk_ratio"),
        n_stores.cast("int").alias("store_count"),
        n_rivals.cast("int").alias("competitor_density"),
        store_density.cast("decimal(10,4)").alias("store_density"),
        saturation.cast("decimal(10,4)").alias("market_saturation"),
        infra.cast("decimal(18,2)").alias("infrastructure_score"),
        attract.cast("decimal(18,2)").alias("market_attractiveness_score"),
        ready.cast("decimal(18,2)").alias("expansion_readiness_score"),
        risk.cast("decimal(18,2)").alias("risk_score"),
        final.cast("decimal(18,2)").alias("final_location_score"),
        priority.alias("expansion_priority"),
        F.coalesce(premium, F.lit(False)).alias("premium_store_viable"),
        risk_flag.alias("risk_flag"),
        F.col("latitude").cast("decimal(10,6)"), F.col("longitude").cast("decimal(10,6)"),
        "major_towns")


# -------------------------------------------------------------- store performance

def rivals_per_county(competitor_stores: DataFrame) -> DataFrame:
    """Rival store count, truncated mean size and mean revenue per county key."""
    return (competitor_stores.withColumn("ckey", county_key("county")).groupBy("ckey").agg(
        F.count(F.lit(1)).alias("rival_stores"),
        _int_mean(F.col("store_size_sqm")).alias("rival_mean_size"),
        F.avg("estimated_monthly_revenue_kes").alias("rival_mean_revenue")))


def store_performance(pos: DataFrame, stores: DataFrame, competitor_stores: DataFrame,
                      cv: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per own store: sales, efficiency against the 90th percentile, county gap and risk flags.

    Sales are first reduced to one row per (store, customer), which also
    carries the buyer's value score for line-weighted means, then to one row
    per store.  The 90th percentile is an exact aggregate over the store table
    and joins back as a one-row broadcast.
    """
    ident = identified_lines(pos)
    pairs = ident.groupBy("store_id", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("final_price_kes").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.max("transaction_date").alias("last_date"))
    buyer = cv.select("customer_id", "customer_value_score",
                      F.col("premium_customer_flag").cast("int").alias("premium"))
    pairs = pairs.join(buyer, "customer_id", "left")
    has_cv = F.col("customer_value_score").isNotNull()
    per_store = pairs.groupBy("store_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("revenue").alias("total_revenue_kes"),
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("unique_customers"),
        F.max("last_date").alias("last_transaction_date"),
        F.try_divide(F.sum(F.when(has_cv, F.col("lines") * F.col("customer_value_score"))),
                     F.sum(F.when(has_cv, F.col("lines")))).alias("avg_customer_value"),
        F.try_divide(F.sum(F.when(has_cv, F.col("lines") * F.col("premium"))),
                     F.sum(F.when(has_cv, F.col("lines")))).alias("premium_customer_ratio"))
    known = F.col("customer_id").isNotNull() & (F.col("customer_id") != ANONYMOUS)
    # One pass over all lines: the first sale counts every line, transactions only identified ones.
    per_store_all = pos.groupBy("store_id").agg(
        F.min("transaction_date").alias("first_sale"),
        F.countDistinct(F.when(known, F.col("transaction_id"))).alias("total_transactions"))
    df = (per_store.join(per_store_all, "store_id")
          .join(stores.select("store_id", "store_name", "county",
                              F.col("format").alias("store_format"), "size_sqm"),
                "store_id", "inner")
          .withColumn("ckey", county_key("county"))
          .join(rivals_per_county(competitor_stores), "ckey", "left"))
    revenue = F.col("total_revenue_kes")
    rps = _div0(revenue, F.col("size_sqm"))
    df = df.withColumn("_rps", rps)
    p90 = (df.filter(F.col("_rps") > 0)
           .select(F.percentile(F.col("_rps").cast("double"), 0.9)).scalar())
    county_avg = F.avg(revenue).over(Window.partitionBy("ckey"))
    df = df.withColumn("_p90", p90).withColumn("_county_avg", county_avg)
    vs = F.lit(100) * (F.try_divide(revenue, F.col("_county_avg")) - F.lit(1))
    efficiency = F.least(F.greatest(F.lit(100) * F.try_divide(F.col("_rps").cast("double"),
                                                              F.col("_p90")), F.lit(0.0)),
                         F.lit(100.0))
    days = F.datediff(F.lit(as_of).cast("date"), F.col("last_transaction_date"))
    rivals = F.coalesce(F.col("rival_stores"), F.lit(0))
    tier = (F.when(revenue > 1000000, "High").when(revenue > 500000, "Medium").otherwise("Low"))
    return df.select(
        "store_id", "store_name", "county", "store_format", F.col("size_sqm").cast("int"),
        F.date_sub(F.col("first_sale"), 2).alias("opening_date"),
        F.col("total_transactions").cast("int"),
        revenue.cast("decimal(18,2)").alias("total_revenue_kes"),
        F.try_divide(revenue, F.col("lines")).cast("decimal(18,2)").alias("avg_transaction_value"),
        F.col("unique_customers").cast("int"),
        "last_transaction_date",
        days.cast("int").alias("days_since_last_sale"),
        F.col("_rps").cast("decimal(18,2)").alias("revenue_per_sqm"),
        _div0(revenue, F.col("unique_customers")).cast("decimal(18,2)").alias("revenue_per_customer"),
        _div0(F.col("units"), F.col("total_transactions")).cast("decimal(10,2)")
        .alias("avg_items_per_transaction"),
        F.col("avg_customer_value").cast("decimal(5,2)"),
        F.col("premium_customer_ratio").cast("decimal(5,2)"),
        rivals.cast("int").alias("competitors_in_county"),
        F.col("rival_mean_size").cast("decimal(10,2)").alias("avg_competitor_size"),
        tier.alias("revenue_tier"),
        vs.cast("decimal(10,2)").alias("vs_county_average"),
        efficiency.cast("decimal(5,2)").alias("efficiency_score"),
        F.coalesce(vs < -20, F.lit(False)).alias("underperforming_flag"),
        F.coalesce((rivals > 3) & (vs < -10), F.lit(False)).alias("cannibalization_risk"),
        F.coalesce((days > 30) | (F.col("unique_customers") < 10), F.lit(False)).alias("at_risk_flag"))


# -------------------------------------------------------------- location scoring

def location_scoring(locations: DataFrame, dc: DataFrame, competitor_stores: DataFrame,
                     score_scale: int = 1) -> DataFrame:
    """Score candidate sites on site quality, county market and competition.

    ``score_scale`` multiplies the 1..10 visibility and accessibility scores
    (use 10 to read them as 0..100 and make every recommendation reachable).
    """
    county = dc.select(
        county_key("county_name").alias("ckey"),
        F.col("population_2023").alias("county_population"),
        F.col("avg_household_income_kes").alias("county_income_kes"),
        F.col("latest_unemployment_rate").alias("county_unemployment_rate"),
        F.col("store_count").alias("county_store_count"),
        F.col("competitor_density").alias("county_competitor_density"),
        F.col("market_attractiveness_score").alias("_attract"))
    df = (locations.withColumn("ckey", county_key("county"))
          .join(county, "ckey", "left").join(rivals_per_county(competitor_stores), "ckey", "left"))
    rivals = F.coalesce(F.col("rival_stores"), F.lit(0))
    site = (dec("0.3") * F.col("visibility_score") * score_scale
            + dec("0.3") * F.col("accessibility_score") * score_scale
            + dec("0.4") * F.least(F.lit(5) * F.col("parking_capacity"), F.lit(100)))
    market = F.col("_attract")
    competition = (F.when(rivals >= 5, 0).when(rivals >= 3, 20)
                   .when(rivals >= 1, 40).otherwise(80))
    overall = dec("0.4") * site + dec("0.4") * market + dec("0.2") * competition
    rec = (F.when((site > 70) & (market > 70) & (competition > 60), "Recommended")
            .when((site > 50) & (market > 60) & (competition > 40), "Consider")
            .otherwise("Not Recommended"))
    income = F.col("county_income_kes")
    size = F.col("property_size_sqm")
    fmt = (F.when((income > 150000) & (size > 500), "Supermarket")
            .when((income > 80000) & (size > 200), "Neighborhood Store")
            .when(size > 100, "Convenience Store").otherwise("Express Store"))
    per_visit = F.when(income > 150000, 750).when(income > 80000, 270).otherwise(120)
    false = F.lit(False)
    return df.select(
        "location_id", "county", "site_name", "latitude", "longitude", "visibility_score",
        "accessibility_score", "estimated_daily_traffic", "parking_capacity", "zoning",
        F.col("property_size_sqm").cast("decimal(10,2)"), "building_condition",
        "competition_within_1km", "complementary_businesses", "last_survey_date",
        F.col("county_population").cast("int"),
        F.col("county_income_kes").cast("decimal(12,2)"),
        F.col("county_unemployment_rate").cast("decimal(5,2)"),
        F.col("county_store_count").cast("int"),
        F.col("county_competitor_density").cast("int"),
        market.cast("decimal(5,2)").alias("county_market_score"),
        rivals.cast("int").alias("nearby_competitors"),
        F.col("rival_mean_revenue").cast("decimal(18,2)").alias("avg_competitor_revenue"),
        site.cast("decimal(18,2)").alias("site_quality_score"),
        market.cast("decimal(18,2)").alias("market_potential_score"),
        competition.cast("decimal(18,2)").alias("competition_score"),
        overall.cast("decimal(18,2)").alias("overall_location_score"),
        rec.alias("recommendation"), fmt.alias("suggested_store_format"),
        (F.col("estimated_daily_traffic") * per_visit).cast("decimal(18,2)")
        .alias("estimated_monthly_potential_kes"),
        F.coalesce((site > 80) & (market > 80), false).alias("quick_win_flag"),
        F.coalesce((market > 90) & (site > 60), false).alias("long_term_flag"),
        F.coalesce(F.col("zoning").isin("Commercial", "Mixed Use")
                   & F.col("building_condition").isin("Good", "Excellent"), false)
        .alias("infrastructure_ready_flag"))


# --------------------------------------------------------------------- market gap

def county_revenue(pos: DataFrame) -> DataFrame:
    """Sales revenue per store-county key over all lines (anonymous included)."""
    return (pos.groupBy(county_key("store_county").alias("ckey"))
            .agg(F.sum("final_price_kes").alias("current_revenue_kes")))


def market_gap(dc: DataFrame, pos: DataFrame) -> DataFrame:
    """Coverage, penetration and revenue gaps per county, with a recommended action."""
    df = (dc.withColumn("ckey", county_key("county_name"))
          .join(county_revenue(pos), "ckey", "left"))
    pop = F.col("population_2023")
    stores, rivals = F.col("store_count"), F.col("competitor_density")
    customers = F.col("total_customers")
    revenue = F.coalesce(F.col("current_revenue_kes"), F.lit(0))
    per100k = _div0(F.lit(100000) * stores, pop)
    rivals100k = _div0(F.lit(100000) * rivals, pop)
    penetration = _div0(F.lit(100) * customers, pop)
    gap = F.greatest(F.lit(2) - per100k, F.lit(0))
    pen_gap = (dec("0.3") * pop - customers).cast("bigint")
    potential = dec("0.05") * pop * F.col("avg_household_income_kes")
    intensity = (F.when(rivals == 0, "Low").when(rivals <= stores, "Moderate").otherwise("High"))
    saturation = (F.when(per100k > 5, 100).when(per100k > 3, 80).when(per100k > 2, 60)
                  .when(per100k > 1, 40).when(per100k > 0, 20).otherwise(0))
    attract = F.col("market_attractiveness_score")
    opportunity = (F.lit(15) * gap
                   + F.try_divide(F.lit(3000) * F.greatest(pen_gap, F.lit(0)), pop)
                   + dec("0.25") * attract
                   + F.when(intensity == "Low", 15).when(intensity == "Moderate", 7.5)
                   .otherwise(0))
    action = (F.when((gap > 1) & (pen_gap > 10000), "High Priority - Open New Store")
               .when((gap > 0.5) & (attract > 70), "Medium Priority - Expand Existing")
               .when((pen_gap > 5000) & (intensity == "Low"), "High Priority - Market Entry")
               .when((gap > 0) & (F.col("expansion_priority") == "High"),
                     "Consider - Market Development")
               .when(saturation > 80, "Monitor - Market Saturated")
               .otherwise("Maintain - Adequate Coverage"))
    false = F.lit(False)
    return df.select(
        "county_name", "population_2023", "avg_household_income_kes",
        "store_count", "competitor_density", "total_customers",
        revenue.cast("decimal(18,2)").alias("current_revenue_kes"),
        per100k.cast("decimal(10,4)").alias("stores_per_100k"),
        rivals100k.cast("decimal(10,4)").alias("competitors_per_100k"),
        penetration.cast("decimal(5,2)").alias("customer_penetration_rate"),
        gap.cast("decimal(10,4)").alias("store_coverage_gap"),
        pen_gap.cast("int").alias("customer_penetration_gap"),
        (potential - revenue).cast("decimal(18,2)").alias("revenue_gap_kes"),
        potential.cast("decimal(18,2)").alias("estimated_market_potential_kes"),
        attract.cast("decimal(18,2)").alias("market_attractiveness_score"),
        "expansion_priority",
        intensity.alias("competitive_intensity"),
        saturation.cast("decimal(5,2)").alias("market_saturation"),
        opportunity.cast("decimal(18,2)").alias("opportunity_score"),
        action.alias("recommended_action"),
        F.ceil(gap * pop / F.lit(100000)).cast("int").alias("estimated_new_stores_needed"),
        (potential - revenue).cast("decimal(18,2)").alias("revenue_opportunity_kes"),
        F.coalesce((gap > 0.5) & (penetration < 20), false).alias("underserved_flag"),
        F.coalesce(saturation > 80, false).alias("overserved_flag"),
        F.coalesce(opportunity > 70, false).alias("high_opportunity_flag"))


# ---------------------------------------------------------- competitive intensity

def competitive_intensity(dc: DataFrame, competitor_stores: DataFrame,
                          competitors: DataFrame, top_n: int | None = None) -> DataFrame:
    """Rival concentration, intensity, entry barrier and strategy per county.

    ``top_3_competitors`` lists every named chain by store count by default;
    ``top_n`` limits the list to that many chains.
    """
    chains = (competitor_stores.withColumn("ckey", county_key("county"))
              .join(competitors.select("competitor_id", "competitor_name"), "competitor_id")
              .groupBy("ckey", "competitor_id", "competitor_name")
              .agg(F.count(F.lit(1)).alias("n"),
                   _int_mean(F.col("store_size_sqm")).alias("mean_size")))
    if top_n is not None:
        rank = F.row_number().over(Window.partitionBy("ckey").orderBy(
            F.col("n").desc(), F.col("competitor_name").asc_nulls_last()))
        listed = F.when(F.col("competitor_name").isNotNull() & (rank <= top_n), True)
        chains = chains.withColumn("_listed", listed)
    else:
        chains = chains.withColumn("_listed", F.col("competitor_name").isNotNull())
    chains = chains.withColumn(
        "_label", F.when(F.col("_listed"),
                         F.concat(F.col("competitor_name"), F.lit(" ("),
                                  F.col("n").cast("string"), F.lit(")"))))
    per_county = chains.groupBy("ckey").agg(
        F.sum("n").alias("rival_stores"),
        F.count(F.col("competitor_name")).alias("named_chains"),
        _int_mean(F.col("mean_size")).alias("avg_competitor_size"),
        F.expr("listagg(_label, ', ') WITHIN GROUP (ORDER BY n DESC, competitor_name ASC)")
        .alias("rival_list"))
    df = (dc.withColumn("ckey", county_key("county_name"))
          .join(per_county, "ckey", "left"))
    ours = F.col("store_count")
    rivals = F.coalesce(F.col("rival_stores"), F.lit(0))
    pop = F.col("population_2023")
    share = _div0(F.lit(100) * ours, ours + rivals).cast("decimal(5,2)")
    s = share / F.lit(100)
    rest = (F.lit(1) - s) * (F.lit(1) - s)
    hhi = F.when(rivals > 0, s * s + rest / rivals).otherwise(s * s).cast("decimal(5,4)")
    per100k = _div0(F.lit(100000) * (ours + rivals), pop).cast("decimal(10,4)")
    rivals100k = _div0(F.lit(100000) * rivals, pop).cast("decimal(10,4)")
    size = F.coalesce(F.col("avg_competitor_size"), F.lit(0))
    intensity = (dec("0.3") * F.least(rivals100k, F.lit(100))
                 + F.lit(2) * F.least(F.coalesce(F.col("named_chains"), F.lit(0)), F.lit(10))
                 + F.when(size > 300, 10).when(size > 200, 6).when(size > 100, 3).otherwise(0)
                 + F.when(share < 30, 30).when(share < 50, 20).when(share < 70, 10)
                 .otherwise(0)).cast("decimal(18,2)")
    level = (F.when(intensity > 80, "Very High").when(intensity > 60, "High")
             .when(intensity > 40, "Moderate").otherwise("Low"))
    # The barrier uses the index as reported, to four places.
    barrier = dec("0.6") * intensity + F.lit(40) * hhi
    strategy = (F.when(intensity > 80, "Avoid - High Competition")
                 .when((intensity > 60) & (share < 20), "Defend - Strong Competition")
                 .when((intensity > 40) & (share > 50), "Expand - Dominant Position")
                 .when((intensity < 40) & (share < 30), "Enter - Low Competition")
                 .when(rivals == 0, "Aggressive Expansion - No Competition")
                 .otherwise("Selective Growth"))
    pressure = F.when(intensity > 70, "High").when(intensity > 50, "Medium").otherwise("Low")
    false = F.lit(False)
    return df.select(
        "county_name", (ours + rivals).cast("int").alias("total_stores"),
        ours.cast("int").alias("our_store_count"), rivals.cast("int").alias("competitor_store_count"),
        share.alias("market_share_percentage"), pop.cast("int").alias("population"),
        per100k.alias("stores_per_100k"), rivals100k.alias("competitors_per_100k"),
        hhi.alias("herfindahl_index"),
        F.coalesce(F.nullif(F.col("rival_list"), F.lit("")),
                   F.lit("No Competitors")).alias("top_3_competitors"),
        size.cast("decimal(10,2)").alias("avg_competitor_size"),
        intensity.alias("competitive_intensity_score"), level.alias("competitive_intensity_level"),
        barrier.cast("decimal(18,2)").alias("entry_barrier_score"),
        strategy.alias("recommended_strategy"), pressure.alias("pricing_pressure_level"),
        (F.lit(100) - intensity).cast("decimal(18,2)").alias("market_growth_potential"),
        F.coalesce(intensity > 70, false).alias("saturated_market_flag"),
        F.coalesce((rivals == 0) & (pop > 50000), false).alias("underserved_market_flag"),
        F.coalesce(share > 50, false).alias("dominant_position_flag"))


# ------------------------------------------------------------------ store monthly

def store_monthly(pos: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly sales per own store, all lines included (anonymous and unknown customers).

    Lines are aggregated per (store, year, month) before the join with the
    store list, which is small and broadcast.
    """
    monthly = pos.groupBy("store_id",
                          F.year("transaction_date").alias("year"),
                          F.month("transaction_date").alias("month")).agg(
        F.countDistinct("transaction_id").alias("transactions"),
        F.sum("final_price_kes").alias("monthly_revenue"),
        F.avg(F.col("final_price_kes").cast("double")).alias("avg_transaction_value"),
        F.sum("quantity").alias("units_sold"))
    df = monthly.join(stores.select("store_id", "store_name", "format", "county", "size_sqm"),
                      "store_id", "inner")
    return df.select(
        "store_id", "store_name", "format", "county",
        F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("transactions").cast("bigint"),
        F.col("monthly_revenue").cast("decimal(18,2)"),
        "avg_transaction_value",
        F.col("units_sold").cast("bigint"),
        F.try_divide(F.col("monthly_revenue").cast("double"),
                     F.nullif(F.col("size_sqm"), F.lit(0)).cast("double")).alias("revenue_per_sqm"))
