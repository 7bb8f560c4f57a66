"""Market analysis over silver: county master, sales by county and month,
demand gaps, infrastructure, retention, resilience, return potential,
expansion priority, tiers and scenario rankings, and the dashboard tables.

County tables have one row per county (a small, fixed set), so maxima and
percentiles over them are single-row aggregates joined back by broadcast.
Large inputs (sale lines, customers) are always aggregated to county level
before any join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from sitewise.functions.parse import county_key
from sitewise.operators.ranking import rank_within, top_k
from sitewise.plans.silver import DEFAULT_AS_OF


def _with_key(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn("ckey", county_key(column))


def _with_maxima(df: DataFrame, **exprs: Column) -> DataFrame:
    """Attach whole-table aggregates to every row through one scalar subquery.

    All aggregates travel in one struct, so the input plan is referenced once
    more, not once per aggregate.
    """
    packed = df.select(F.struct(*[e.alias(name) for name, e in exprs.items()])).scalar()
    df = df.withColumn("_aggs", packed)
    for name in exprs:
        df = df.withColumn(name, F.col("_aggs").getField(name))
    return df.drop("_aggs")


def _int_mean(values: Column) -> Column:
    return F.try_divide(F.sum(values), F.count(values)).cast("int")


# ------------------------------------------------------------------ county master

def county_master(counties: DataFrame, stores: DataFrame, competitor_stores: DataFrame) -> DataFrame:
    """County demographics with distinct own stores and distinct rival chains."""
    own = (_with_key(stores, "county").groupBy("ckey")
           .agg(F.countDistinct("store_id").alias("own_stores")))
    chains = (_with_key(competitor_stores, "county").groupBy("ckey")
              .agg(F.countDistinct("competitor_id").alias("total_competitors")))
    df = _with_key(counties, "county_name").join(own, "ckey", "left").join(chains, "ckey", "left")
    return df.select(
        "county_id", "county_name", F.col("population_2023").alias("population"),
        F.col("population_density_psqkm").alias("population_density"),
        "urbanization_rate", F.col("avg_household_income_kes").alias("avg_household_income"),
        "unemployment_rate", "poverty_rate", "road_infrastructure_score",
        "public_transport_score", "internet_penetration", "literacy_rate", "security_index",
        F.coalesce("own_stores", F.lit(0)).cast("bigint").alias("own_stores"),
        F.coalesce("total_competitors", F.lit(0)).cast("bigint").alias("total_competitors"))


LATEST_INDICATORS = ["gdp_growth_rate", "inflation_rate", "retail_sales_index",
                     "consumer_confidence_index", "retail_vacancy_rate"]


def latest_period_rows(economic: DataFrame, columns: list[str]) -> DataFrame:
    """Economic rows of the single latest year_month over all counties, one row per county key.

    Identical repeated rows count once; if a county still has several rows the
    one with the greatest indicator values is kept, so the choice is stable.
    """
    latest = economic.select(F.max("year_month")).scalar()
    rows = (economic.filter((F.col("year_month") == latest) & F.col("county").isNotNull())
            .select(county_key("county").alias("ckey"), *columns).distinct())
    w = Window.partitionBy("ckey").orderBy(*[F.col(c).desc_nulls_last() for c in columns])
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def with_latest_economic(master: DataFrame, economic: DataFrame) -> DataFrame:
    """County master plus the indicators of the economy-wide latest month."""
    rows = latest_period_rows(economic, LATEST_INDICATORS)
    df = _with_key(master, "county_name").join(rows, "ckey", "left")
    complete = F.lit(True)
    for c in LATEST_INDICATORS:
        complete = complete & F.col(c).isNotNull()
    return df.select("county_id", "county_name", "population", "own_stores", "total_competitors",
                     *LATEST_INDICATORS, complete.alias("is_complete"))


# ------------------------------------------------------------------------- sales

def county_monthly_sales(pos: DataFrame) -> DataFrame:
    """Per store-county key and calendar month: customers, transactions, stores, revenue, line mean."""
    return (pos.groupBy(county_key("store_county").alias("county"),
                        F.year("transaction_date").alias("year"),
                        F.month("transaction_date").alias("month"))
            .agg(F.countDistinct("customer_id").alias("unique_customers"),
                 F.countDistinct("transaction_id").alias("total_transactions"),
                 F.countDistinct("store_id").alias("store_count"),
                 F.sum("final_price_kes").cast("decimal(18,2)").alias("total_revenue_kes"),
                 F.avg(F.col("final_price_kes").cast("double")).alias("avg_transaction_value_kes"))
            .select("county", F.col("year").cast("int"), F.col("month").cast("int"),
                    "unique_customers", "total_transactions", "store_count",
                    "total_revenue_kes", "avg_transaction_value_kes"))


def demand_projection(monthly_sales: DataFrame) -> DataFrame:
    """Revenue of the next 12 months per county: last year's months times the growth over the year before.

    ``backtest_error`` projects the last 12 months by the same rule from the
    24 before them and compares: the sum of absolute errors over actual
    revenue.  Months without sales count as 0.  Each county's months, a few
    dozen, are held in one map.
    """
    number = F.col("year") * 12 + F.col("month") - 1
    df = (monthly_sales.groupBy("county")
          .agg(F.map_from_entries(F.collect_list(F.struct(number, F.col("total_revenue_kes").cast("double")))).alias("sold"),
               F.max(number).alias("last"))
          .withColumn("last", F.max("last").over(Window.partitionBy())))
    at = lambda month: F.coalesce(F.try_element_at("sold", month.cast("int")), F.lit(0.0))
    months = lambda years_ago: F.sequence(F.col("last") - 12 * years_ago - 11, F.col("last") - 12 * years_ago)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    for name, years_ago in (("recent", 0), ("before", 1), ("earlier", 2)):
        df = df.withColumn(name, total(F.transform(months(years_ago), at)))
    growth = lambda new, old: F.when(F.col(old) == 0, F.lit(1.0)).otherwise(F.try_divide(new, old))
    missed = total(F.transform(months(0), lambda m: F.abs(F.col("earlier_growth") * at(m - 12) - at(m))))
    return (df.withColumn("growth", growth("recent", "before")).withColumn("earlier_growth", growth("before", "earlier"))
            .withColumn("backtest_error", F.when(F.col("recent") != 0, F.try_divide(missed, "recent")))
            .withColumn("past", F.explode(months(0)))
            .select("county", (F.floor(F.col("past") / 12) + 1).cast("int").alias("year"),
                    (F.col("past") % 12 + 1).cast("int").alias("month"), "growth",
                    (F.col("growth") * at(F.col("past"))).alias("projected_revenue_kes"), "backtest_error"))


def purchase_cohorts(lines: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again in every later month.

    ``lines`` are sale lines with a known customer.  They are summed to
    customer and month before customers are assigned to cohorts.
    """
    by_customer = Window.partitionBy("customer_id")
    since = lambda month: F.months_between(month, "cohort_month").cast("int")
    cells = (lines.groupBy("customer_id", F.trunc("transaction_date", "month").alias("month"))
             .agg(F.sum("final_price_kes").alias("revenue"))
             .withColumn("cohort_month", F.min("month").over(by_customer))
             .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue")))
    cohorts = (cells.groupBy("cohort_month")
               .agg(F.map_from_entries(F.collect_list(F.struct(since("month"), F.struct("active", "revenue")))).alias("at"),
                    F.max("month").alias("last"))
               .withColumn("last", F.max("last").over(Window.partitionBy()))
               .withColumn("months_since", F.explode(F.sequence(F.lit(0), since("last")))))
    found = F.try_element_at("at", F.col("months_since"))
    size, active = F.try_element_at("at", F.lit(0))["active"], F.coalesce(found["active"], F.lit(0).cast("bigint"))
    return cohorts.select(
        "cohort_month", "months_since", size.alias("cohort_customers"), active.alias("active_customers"),
        F.coalesce(found["revenue"], F.lit(0)).cast("decimal(18,2)").alias("revenue_kes"),
        (F.lit(100.0) * active / size).alias("retention_rate"))


def month_lines(pos: DataFrame, period: tuple[int, int] | None = None) -> DataFrame:
    """Sale lines of one calendar month: the given (year, month), or the latest month present.

    The month is applied as a date range on ``transaction_date`` so it can be
    pushed to the scan of a stored table.
    """
    if period is not None:
        start = dt.date(period[0], period[1], 1)
        end = dt.date(period[0] + period[1] // 12, period[1] % 12 + 1, 1)
        return pos.filter((F.col("transaction_date") >= F.lit(start))
                          & (F.col("transaction_date") < F.lit(end)))
    start = pos.select(F.trunc(F.max("transaction_date"), "month")).scalar()
    return pos.filter((F.col("transaction_date") >= start)
                      & (F.col("transaction_date") < F.add_months(start, 1)))


def period_sales(pos: DataFrame, period: tuple[int, int] | None = None) -> DataFrame:
    """County sales for one month with revenue and mean-line-value ranks (ties by county)."""
    df = county_monthly_sales(month_lines(pos, period))
    df = rank_within(df, "revenue_rank", [F.col("total_revenue_kes").desc(), F.col("county").asc()])
    df = rank_within(df, "value_rank", [F.col("avg_transaction_value_kes").desc(),
                                        F.col("county").asc()])
    return df.withColumn("revenue_rank", F.col("revenue_rank").cast("int")) \
             .withColumn("value_rank", F.col("value_rank").cast("int"))


# ------------------------------------------------------------- demand and infra

def _gap_score(pop, max_pop, urb, own, comp) -> Column:
    return (F.lit(0.3) * F.try_divide(pop.cast("double"), max_pop.cast("double"))
            + F.lit(0.2) * urb.cast("double") / F.lit(100.0)
            + F.lit(0.25) / (own + F.lit(1))
            + F.lit(0.25) / (comp + F.lit(1)))


def demand_gap_score(master: DataFrame) -> DataFrame:
    """Unmet-demand score from population, urbanization and sparse competition, ranked."""
    df = _with_maxima(master, _max_pop=F.max("population"))
    df = df.withColumn("market_gap_score",
                       _gap_score(F.col("population"), F.col("_max_pop"),
                                  F.col("urbanization_rate"), F.col("own_stores"),
                                  F.col("total_competitors")))
    df = rank_within(df, "rank", [F.col("market_gap_score").desc_nulls_last(),
                                  F.col("county_name").asc()])
    return df.select("county_id", "county_name", "population", "urbanization_rate", "own_stores",
                     "total_competitors", "market_gap_score", F.col("rank").cast("int"))


def _composite(road: Column, transport: Column, internet: Column) -> Column:
    return (F.lit(0.4) * road.cast("double") + F.lit(0.3) * transport.cast("double")
            + F.lit(0.3) * internet.cast("double"))


def infrastructure_index(master: DataFrame, latest_sales: DataFrame) -> DataFrame:
    """Composite infrastructure index per county with the latest month's revenue."""
    sales = latest_sales.select(F.col("county").alias("ckey"), "total_revenue_kes",
                                "unique_customers")
    df = _with_key(master, "county_name").join(sales, "ckey", "left")
    return df.select("county_id", "county_name", "road_infrastructure_score",
                     "public_transport_score", "internet_penetration",
                     _composite(F.col("road_infrastructure_score"), F.col("public_transport_score"),
                                F.col("internet_penetration")).alias("infrastructure_composite"),
                     "total_revenue_kes", "unique_customers")


def infrastructure_correlation(index: DataFrame) -> DataFrame:
    """Pearson correlation of the index and revenue (missing revenue as 0); null if either is constant."""
    x = F.col("infrastructure_composite")
    y = F.coalesce(F.col("total_revenue_kes").cast("double"), F.lit(0.0))
    return index.agg(
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("correlation"),
        F.count(F.lit(1)).alias("counties"))


def revenue_trend(index: DataFrame, points: int = 100) -> DataFrame:
    """Least-squares quadratic of revenue (millions) on the index, evaluated on an even grid.

    The normal equations use power sums of x centred on its mean, solved in
    closed form (Cramer's rule) as column expressions: one aggregate pass.
    """
    data = index.filter(F.col("total_revenue_kes").isNotNull()).select(
        F.col("infrastructure_composite").alias("x"),
        (F.col("total_revenue_kes").cast("double") / F.lit(1e6)).alias("y"))
    data = _with_maxima(data, mx=F.avg("x"), lo=F.min("x"), hi=F.max("x"),
                        nx=F.countDistinct("x"))
    u = F.col("x") - F.col("mx")
    y = F.col("y")
    sums = data.groupBy("mx", "lo", "hi", "nx").agg(
        F.count(F.lit(1)).cast("double").alias("s0"), F.sum(u).alias("s1"),
        F.sum(u * u).alias("s2"), F.sum(u * u * u).alias("s3"), F.sum(u * u * u * u).alias("s4"),
        F.sum(y).alias("t0"), F.sum(u * y).alias("t1"), F.sum(u * u * y).alias("t2"))
    s0, s1, s2, s3, s4 = (F.col(c) for c in ("s0", "s1", "s2", "s3", "s4"))
    t0, t1, t2 = F.col("t0"), F.col("t1"), F.col("t2")

    def det3(a, b, c, d, e, f, g, h, i):
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    det = det3(s0, s1, s2, s1, s2, s3, s2, s3, s4)
    coef_a = det3(t0, s1, s2, t1, s2, s3, t2, s3, s4) / det
    coef_b = det3(s0, t0, s2, s1, t1, s3, s2, t2, s4) / det
    coef_c = det3(s0, s1, t0, s1, s2, t1, s2, s3, t2) / det
    fit = (sums.filter(F.col("nx") >= 3)
           .select("mx", "lo", "hi", coef_a.alias("a"), coef_b.alias("b"), coef_c.alias("c"),
                   F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")))
    x_value = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    d = x_value - F.col("mx")
    return fit.select(F.col("point").cast("int"), x_value.alias("x_value"),
                      (F.col("a") + F.col("b") * d + F.col("c") * d * d)
                      .alias("fitted_revenue_millions"))


# ----------------------------------------------------------------------- customers

def segment_value(crm: DataFrame, by_key: bool = False) -> DataFrame:
    """Per county and segment: customers, lifetime value, frequency, basket value, status counts.

    ``by_key=True`` puts county spellings that differ only in case or padding
    together (under the normalised key), for joins with county tables.
    """
    county = county_key("county").alias("county") if by_key else F.col("county")
    df = crm.groupBy(county, "customer_segment").agg(
        F.countDistinct("customer_id").alias("segment_customers"),
        F.avg(F.col("lifetime_value_kes").cast("double")).alias("avg_ltv_kes"),
        _int_mean(F.col("purchase_frequency_monthly")).alias("avg_purchase_frequency"),
        F.avg(F.col("avg_transaction_value_kes").cast("double")).alias("avg_transaction_kes"),
        F.countDistinct(F.when(F.col("customer_status") == "Active", F.col("customer_id")))
        .alias("active_customers"),
        F.countDistinct(F.when(F.col("customer_status") == "Inactive", F.col("customer_id")))
        .alias("inactive_customers"))
    df = rank_within(df, "ltv_rank", [F.col("avg_ltv_kes").desc_nulls_last(),
                                      F.col("county").asc_nulls_first(),
                                      F.col("customer_segment").asc_nulls_first()])
    return df.withColumn("ltv_rank", F.col("ltv_rank").cast("int"))


def county_retention(segments: DataFrame) -> DataFrame:
    """Roll segment figures up to counties with unweighted means and a retention rate."""
    df = segments.groupBy("county").agg(
        F.sum("segment_customers").cast("bigint").alias("segment_customers"),
        F.avg("avg_ltv_kes").alias("avg_ltv_kes"),
        F.avg(F.col("avg_purchase_frequency").cast("double")).alias("avg_purchase_frequency"),
        F.sum("active_customers").cast("bigint").alias("active_customers"),
        F.sum("inactive_customers").cast("bigint").alias("inactive_customers"))
    total = F.col("active_customers") + F.col("inactive_customers")
    return df.withColumn("retention_rate", F.try_divide(F.lit(100.0) * F.col("active_customers"),
                                                        F.nullif(total, F.lit(0))))


def county_customers(crm: DataFrame, by_key: bool = False) -> DataFrame:
    """Per county: customers, mean lifetime value, truncated mean frequency, active customers."""
    group = county_key("county").alias("county") if by_key else F.col("county")
    return crm.groupBy(group).agg(
        F.countDistinct("customer_id").alias("total_customers"),
        F.avg(F.col("lifetime_value_kes").cast("double")).alias("avg_ltv_kes"),
        _int_mean(F.col("purchase_frequency_monthly")).alias("avg_purchase_frequency"),
        F.countDistinct(F.when(F.col("customer_status") == "Active", F.col("customer_id")))
        .alias("active_customers"))


# -------------------------------------------------------------------------- stores

def recent_store_productivity(stores: DataFrame, pos: DataFrame,
                              as_of: dt.date = DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Trailing-period productivity per own store, ranked best and worst by revenue per sqm."""
    as_of_lit = F.lit(as_of).cast("date")
    recent = pos.filter((F.col("transaction_date") >= F.add_months(as_of_lit, -months))
                        & (F.col("transaction_date") <= as_of_lit))
    per_store = recent.groupBy("store_id").agg(
        F.countDistinct("customer_id").alias("unique_customers"),
        F.sum("final_price_kes").cast("decimal(18,2)").alias("total_revenue_kes"),
        F.avg(F.col("final_price_kes").cast("double")).alias("avg_transaction_kes"),
        F.count(F.lit(1)).alias("total_transactions"))
    df = per_store.join(stores.select("store_id", "store_name", "county", "format", "size_sqm"),
                        "store_id", "inner")
    size = F.col("size_sqm").cast("double")
    df = (df.withColumn("revenue_per_sqm", F.try_divide(F.col("total_revenue_kes").cast("double"), size))
            .withColumn("customers_per_sqm", F.try_divide(F.col("unique_customers").cast("double"), size)))
    df = rank_within(df, "rank_best", [F.col("revenue_per_sqm").desc_nulls_last(),
                                       F.col("store_id").asc()])
    df = rank_within(df, "rank_worst", [F.col("revenue_per_sqm").asc_nulls_last(),
                                        F.col("store_id").asc()])
    return df.select("store_id", "store_name", "county", "format", "size_sqm",
                     "unique_customers", "total_revenue_kes", "avg_transaction_kes",
                     "total_transactions", "revenue_per_sqm", "customers_per_sqm",
                     F.col("rank_best").cast("int"), F.col("rank_worst").cast("int"))


def market_saturation(stores: DataFrame, competitor_stores: DataFrame) -> DataFrame:
    """Per own-store county: own stores, rival chains, rival revenue (each store once), ratio.

    Both sides are aggregated to county level before the join, so rival
    revenue is not multiplied by the number of own stores.
    """
    own = (_with_key(stores, "county").groupBy("ckey")
           .agg(F.countDistinct("store_id").alias("own_stores")))
    rival_once = _with_key(competitor_stores, "county").dropDuplicates(["ckey", "store_id"])
    rivals = rival_once.groupBy("ckey").agg(
        F.countDistinct("competitor_id").alias("competitor_count"),
        F.sum("estimated_monthly_revenue_kes").alias("competitor_estimated_revenue"))
    df = own.join(rivals, "ckey", "left")
    n = F.coalesce(F.col("competitor_count"), F.lit(0)).cast("bigint")
    return df.select(F.col("ckey").alias("county"), F.col("own_stores").cast("bigint"),
                     n.alias("competitor_count"),
                     F.coalesce(F.col("competitor_estimated_revenue"), F.lit(0))
                     .cast("decimal(18,2)").alias("competitor_estimated_revenue"),
                     (n / (F.col("own_stores") + F.lit(0.1))).cast("double").alias("competition_ratio"))


# ------------------------------------------------------------------------- economy

def economic_resilience(economic: DataFrame) -> DataFrame:
    """Stability score per county from indicator volatility, retail activity and growth."""
    df = (economic.filter(F.col("county").isNotNull())
          .groupBy(county_key("county").alias("county")).agg(
              F.stddev_samp(F.col("inflation_rate").cast("double")).alias("inflation_volatility"),
              F.stddev_samp(F.col("unemployment_rate").cast("double")).alias("unemployment_volatility"),
              F.stddev_samp(F.col("consumer_confidence_index").cast("double")).alias("confidence_volatility"),
              F.avg(F.col("retail_sales_index").cast("double")).alias("avg_retail_sales_index"),
              F.avg(F.col("gdp_growth_rate").cast("double")).alias("avg_gdp_growth")))
    z = F.lit(0.0)
    score = F.lit(0.25) * (
        (F.lit(100.0) - F.coalesce("inflation_volatility", z)) / F.lit(100.0)
        + (F.lit(100.0) - F.coalesce("unemployment_volatility", z)) / F.lit(100.0)
        + F.coalesce("avg_retail_sales_index", z) / F.lit(200.0)
        + (F.coalesce("avg_gdp_growth", z) + F.lit(5.0)) / F.lit(10.0))
    df = df.withColumn("resilience_score", score)
    df = rank_within(df, "score_rank", [F.col("resilience_score").desc(), F.col("county").asc()])
    df = rank_within(df, "volatility_rank", [F.col("inflation_volatility").desc_nulls_last(),
                                             F.col("county").asc()])
    return df.withColumn("score_rank", F.col("score_rank").cast("int")) \
             .withColumn("volatility_rank", F.col("volatility_rank").cast("int"))


# ---------------------------------------------------------------- expansion scores

def roi_potential(master: DataFrame, latest_sales: DataFrame, retention: DataFrame) -> DataFrame:
    """Return-potential score per county from income, penetration, competition and urbanization.

    ``retention`` must hold one row per normalised county key
    (from ``segment_value(..., by_key=True)``).
    """
    sales = latest_sales.select(F.col("county").alias("ckey"), "total_revenue_kes", "unique_customers")
    ret = retention.select(F.col("county").alias("ckey"), "avg_ltv_kes", "retention_rate")
    df = _with_key(master, "county_name").join(sales, "ckey", "left").join(ret, "ckey", "left")
    pop1 = F.col("population").cast("double") + F.lit(1.0)
    customers = F.coalesce(F.col("unique_customers"), F.lit(0)).cast("bigint")
    df = (df.withColumn("unique_customers", customers)
            .withColumn("revenue_per_capita",
                        F.coalesce(F.col("total_revenue_kes").cast("double"), F.lit(0.0)) / pop1)
            .withColumn("market_penetration", F.lit(100.0) * customers / pop1)
            .withColumn("competition_factor", F.lit(1.0) / (F.col("total_competitors") + F.lit(1)))
            .withColumn("_income", F.coalesce(F.col("avg_household_income").cast("double"), F.lit(0.0))))
    df = _with_maxima(df, _max_income=F.max("_income"), _max_pen=F.max("market_penetration"),
                      _max_cf=F.max("competition_factor"))
    score = (F.lit(0.3) * F.try_divide(F.col("_income"), F.col("_max_income"))
             + F.lit(0.25) * F.col("market_penetration") / (F.col("_max_pen") + F.lit(1.0))
             + F.lit(0.25) * F.try_divide(F.col("competition_factor"), F.col("_max_cf"))
             + F.lit(0.2) * F.col("urbanization_rate").cast("double") / F.lit(100.0))
    return df.select("county_id", "county_name", "population", "avg_household_income",
                     "unique_customers", "revenue_per_capita", "market_penetration",
                     "competition_factor", "avg_ltv_kes", "retention_rate",
                     score.alias("roi_potential_score"))


def _priority(roi: Column, resilience: Column, composite: Column) -> Column:
    return (F.lit(0.4) * roi + F.lit(0.35) * F.coalesce(resilience, F.lit(0.5))
            + F.lit(0.25) * F.coalesce(composite, F.lit(50.0)) / F.lit(100.0))


def expansion_priority(roi: DataFrame, resilience: DataFrame, index: DataFrame,
                       master: DataFrame) -> DataFrame:
    """One priority score per county from return potential, resilience and infrastructure."""
    res = resilience.select(F.col("county").alias("ckey"), "resilience_score")
    idx = index.select(county_key("county_name").alias("ckey"), "infrastructure_composite")
    counts = master.select("county_id", "own_stores", "total_competitors")
    df = (_with_key(roi, "county_name").join(res, "ckey", "left").join(idx, "ckey", "left")
          .join(counts, "county_id", "left"))
    return df.select("county_id", "county_name", "population", "avg_household_income",
                     "own_stores", "total_competitors", "roi_potential_score", "resilience_score",
                     "infrastructure_composite",
                     _priority(F.col("roi_potential_score"), F.col("resilience_score"),
                               F.col("infrastructure_composite")).alias("expansion_priority_score"))


def expansion_tiers(priority: DataFrame) -> DataFrame:
    """Tier 1 at or above the 75th percentile, 2 at or above the median, else 3; ranked in tier."""
    score = F.col("expansion_priority_score")
    df = _with_maxima(priority, _p75=F.percentile(score, 0.75), _p50=F.percentile(score, 0.5))
    tier = F.when(score >= F.col("_p75"), 1).when(score >= F.col("_p50"), 2).otherwise(3)
    df = df.withColumn("tier", tier.cast("int"))
    df = rank_within(df, "tier_rank", [score.desc_nulls_last(), F.col("county_name").asc()],
                     partition=["tier"])
    return df.select("county_id", "county_name", "expansion_priority_score", "tier",
                     F.col("tier_rank").cast("int"))


SCENARIOS = [  # (name, resilience factor, return-potential factor)
    ("base", 1.0, 1.0),
    ("inflation", 0.90, 1.0),
    ("income", 1.0, 0.85),
]


def scenario_scores(priority: DataFrame, scenarios: list[tuple[str, float, float]] = SCENARIOS) -> DataFrame:
    """Every county's priority score under each scenario (one row per scenario and county)."""
    parts = []
    for name, res_factor, roi_factor in scenarios:
        parts.append(priority.select(
            F.lit(name).alias("scenario"), "county_id", "county_name",
            _priority(F.col("roi_potential_score") * F.lit(roi_factor),
                      F.col("resilience_score") * F.lit(res_factor),
                      F.col("infrastructure_composite")).alias("scenario_score")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scenario_rankings(priority: DataFrame, k: int = 10,
                      scenarios: list[tuple[str, float, float]] = SCENARIOS) -> DataFrame:
    """Top k counties by priority under each scenario, by default base, inflation shock and income shock."""
    df = rank_within(scenario_scores(priority, scenarios), "rank",
                     [F.col("scenario_score").desc_nulls_last(), F.col("county_name").asc()],
                     partition=["scenario"])
    return df.filter(F.col("rank") <= k).select(
        "scenario", F.col("rank").cast("int"), "county_id", "county_name", "scenario_score")


def stable_markets(rankings: DataFrame, scenarios: int = len(SCENARIOS)) -> DataFrame:
    """Counties in the top k of every scenario, with their base rank; ``scenarios`` tells how many were ranked."""
    return (rankings.groupBy("county_id", "county_name").agg(
        F.countDistinct("scenario").alias("_n"),
        F.max(F.when(F.col("scenario") == "base", F.col("rank"))).alias("base_rank"))
        .filter(F.col("_n") == scenarios).select("county_id", "county_name",
                                         F.col("base_rank").cast("int")))


def scenario_ranks(priority: DataFrame, scenarios: Sequence[tuple[float, float, float]], k: int = 10) -> DataFrame:
    """How firm each county's rank is under scenarios of the caller.

    A scenario gives the factors of return potential, resilience and
    infrastructure.  Missing values take their usual stand-ins, unscaled.
    """
    scored = priority.select("county_id", "county_name", "roi_potential_score", "resilience_score",
                             "infrastructure_composite", F.posexplode(F.array(*[
                                 F.array(*map(F.lit, map(float, factors))) for factors in [(1, 1, 1), *scenarios]
                             ])).alias("scenario", "factor"))
    scaled = [F.col(c) * F.col("factor")[i] for i, c in enumerate(
        ("roi_potential_score", "resilience_score", "infrastructure_composite"))]
    ranked = rank_within(scored.withColumn("score", _priority(*scaled)), "rank",
                         [F.col("score").desc_nulls_last(), F.col("county_name").asc(), F.col("county_id").asc()],
                         partition=["scenario"])
    own = F.when(F.col("scenario") > 0, F.col("rank"))
    firm = ranked.groupBy("county_id", "county_name").agg(
        F.max(F.when(F.col("scenario") == 0, F.col("rank"))).alias("base_rank"), F.min(own).alias("best_rank"),
        F.max(own).alias("worst_rank"), F.avg(own).alias("mean_rank"),
        F.count(F.when(own <= k, 1)).cast("int").alias(f"top{k}_scenarios"))
    return firm.withColumn("stable", F.col(f"top{k}_scenarios") == len(scenarios))


def market_size(master: DataFrame, k: int = 8) -> DataFrame:
    """The k richest counties with income x population / 1e6."""
    ranked = top_k(master, k, [F.col("avg_household_income").desc_nulls_last(),
                               F.col("county_name").asc()])
    return ranked.select(F.col("rank").cast("int"), "county_id", "county_name",
                         "avg_household_income", "population",
                         (F.col("avg_household_income").cast("double")
                          * F.col("population").cast("double") / F.lit(1e6)).alias("market_size"))


# ------------------------------------------------------------------------ dashboard

def dashboard_scores(master: DataFrame, economic: DataFrame, pos: DataFrame,
                     customers_by_key: DataFrame, period: tuple[int, int] = (2025, 12)) -> DataFrame:
    """Wide county table behind the dashboard for one month, with its own formulas.

    ``customers_by_key`` is ``county_customers(crm, by_key=True)``.
    """
    infl = latest_period_rows(economic, ["inflation_rate"])
    sales = (county_monthly_sales(month_lines(pos, period))
             .select(F.col("county").alias("ckey"), "total_revenue_kes", "unique_customers"))
    cust = customers_by_key.select(F.col("county").alias("ckey"), "total_customers")
    df = (_with_key(master, "county_name").join(infl, "ckey", "left")
          .join(sales, "ckey", "left").join(cust, "ckey", "left"))
    df = _with_maxima(df, _max_income=F.max(F.col("avg_household_income").cast("double")),
                      _max_pop=F.max(F.col("population").cast("double")))
    roi = (F.lit(0.4) * F.try_divide(F.col("avg_household_income").cast("double"), F.col("_max_income"))
           + F.lit(0.35) * F.try_divide(F.col("population").cast("double"), F.col("_max_pop"))
           + F.lit(0.25) / (F.col("total_competitors") + F.lit(1)))
    composite = _composite(F.col("road_infrastructure_score"), F.col("public_transport_score"),
                           F.col("internet_penetration"))
    return df.select(
        "county_id", "county_name", "population", "avg_household_income", "own_stores",
        "total_competitors", "inflation_rate", "total_revenue_kes", "unique_customers",
        "total_customers",
        _gap_score(F.col("population"), F.col("_max_pop"), F.col("urbanization_rate"),
                   F.col("own_stores"), F.col("total_competitors")).alias("market_gap_score"),
        roi.alias("roi_potential_score"),
        composite.alias("infrastructure_composite"),
        (F.lit(0.4) * roi + F.lit(0.175) + F.lit(0.25) * composite / F.lit(100.0))
        .alias("expansion_priority_score"),
        (F.col("total_competitors") / (F.col("own_stores") + F.lit(1))).cast("double")
        .alias("competition_ratio"))


def scenario_haircuts(scores: DataFrame, k: int = 10) -> DataFrame:
    """Top k dashboard priority scores at full value and after 10% and 15% haircuts."""
    top = top_k(scores, k, [F.col("expansion_priority_score").desc_nulls_last(),
                            F.col("county_name").asc()])
    parts = [top.select(F.lit(name).alias("scenario"), "county_id", "county_name",
                        (F.col("expansion_priority_score") * F.lit(f)).alias("score"),
                        F.col("rank").cast("int"))
             for name, f in (("base", 1.0), ("inflation", 0.90), ("income", 0.85))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def store_map_points(stores: DataFrame, counties: DataFrame, scores: DataFrame,
                     targets: int = 9) -> DataFrame:
    """Map points: own stores at their county centroid, plus the top-priority counties."""
    coords = counties.select(county_key("county_name").alias("ckey"), "latitude", "longitude")
    store_pts = (_with_key(stores, "county").join(coords, "ckey", "inner")
                 .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                 .select(F.lit("store").alias("kind"), F.col("store_id").alias("point_id"),
                         F.col("store_name").alias("label"), "latitude", "longitude"))
    top = top_k(scores, targets, [F.col("expansion_priority_score").desc_nulls_last(),
                                  F.col("county_name").asc()])
    target_pts = (top.select("county_id", "county_name").join(
        counties.select("county_id", "latitude", "longitude"), "county_id", "left")
        .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select(F.lit("target").alias("kind"), F.col("county_id").alias("point_id"),
                F.col("county_name").alias("label"), "latitude", "longitude"))
    return store_pts.unionByName(target_pts).select(
        "kind", "point_id", "label", F.col("latitude").cast("decimal(10,6)"),
        F.col("longitude").cast("decimal(10,6)"))


# ------------------------------------------------------------------- shortlist

def expansion_shortlist(counties: DataFrame, stores: DataFrame, competitor_stores: DataFrame,
                        pos: DataFrame, crm: DataFrame, economic: DataFrame, k: int = 10) -> DataFrame:
    """End-to-end expansion ranking from silver tables in one plan.

    Per county: priority score, tier, rank under each scenario (null outside
    the top k) and whether it stays in the top k under all of them.
    """
    master = county_master(counties, stores, competitor_stores)
    latest = period_sales(pos)
    retention = county_retention(segment_value(crm, by_key=True))
    resilience = economic_resilience(economic)
    index = infrastructure_index(master, latest)
    roi = roi_potential(master, latest, retention)
    priority = expansion_priority(roi, resilience, index, master)
    tiers = expansion_tiers(priority).select("county_id", "tier")
    ranks = scenario_rankings(priority, k)
    pivot = ranks.groupBy("county_id").agg(
        *[F.max(F.when(F.col("scenario") == name, F.col("rank"))).alias(f"{name}_rank")
          for name, _, _ in SCENARIOS])
    df = priority.select("county_id", "county_name", "expansion_priority_score") \
        .join(tiers, "county_id", "left").join(pivot, "county_id", "left")
    stable = F.lit(True)
    for name, _, _ in SCENARIOS:
        stable = stable & F.col(f"{name}_rank").isNotNull()
    return df.select("county_id", "county_name", "expansion_priority_score", "tier",
                     *[F.col(f"{name}_rank").cast("int") for name, _, _ in SCENARIOS],
                     stable.alias("stable"))
