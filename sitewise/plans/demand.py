"""Where demand lives and moves: shopping between counties, store closures and economic indicators."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sitewise.functions.parse import county_key, squeeze, to_decimal, to_int
from sitewise.plans.marts import ANONYMOUS


def known_customer() -> Column:
    """customer_id, or null where it stands for nobody in particular."""
    return F.nullif(F.col("customer_id"), F.lit(ANONYMOUS))


def shopping_flows(pos: DataFrame, crm: DataFrame) -> DataFrame:
    """What the customers of each town spend in the stores of each county, and its share of the town's spending.

    Lines without a known customer have no home and form a row like any other.
    They meet the customer table under keys of their own, so the many anonymous
    lines spread over all tasks.
    """
    name = lambda c: F.nullif(county_key(c), F.lit(""))
    homes = crm.where(known_customer().isNotNull()).select(F.col("customer_id").alias("_key"), name("county").alias("home_county"), name("area").alias("home_town"))
    lines = pos.select(
        known_customer().alias("customer_id"), "transaction_id", "final_price_kes", name("store_county").alias("store_county"),
        F.coalesce(known_customer(), F.concat(F.lit("\0"), F.col("line_item_id"))).alias("_key"))
    flows = lines.join(homes, "_key", "left").groupBy("home_county", "home_town", "store_county").agg(
        F.countDistinct("customer_id").alias("customers"), F.countDistinct("transaction_id").alias("transactions"),
        F.sum("final_price_kes").cast("decimal(18,2)").alias("revenue_kes"))
    town = F.sum("revenue_kes").over(Window.partitionBy("home_county", "home_town")).cast("double")
    return flows.withColumn("town_share", F.when(town != 0, F.col("revenue_kes").cast("double") / town))


def closure_impact(pos: DataFrame) -> DataFrame:
    """For each store that closes alone: the revenue that each other store would take over, and what is lost.

    A customer moves to the other stores where they already spend, in
    proportion to that spending.  The row without a receiving store holds the
    revenue of those with no such store and of lines without a customer.  Lines
    are first summed to customer and store, so a customer brings at most one row
    for each pair of stores they use.
    """
    revenue = pos.groupBy("store_id", known_customer().alias("customer")).agg(F.sum("final_price_kes").alias("spend"))
    known = revenue.where("customer is not null")
    receiving = known.where("spend > 0")
    total = receiving.groupBy("customer").agg(F.sum("spend").alias("all_spend"))
    leaving = (known.join(total, "customer", "left")
               .withColumn("elsewhere", F.coalesce("all_spend", F.lit(0)) - F.greatest("spend", F.lit(0))))
    moved = (leaving.where("elsewhere > 0").select("customer", F.col("store_id").alias("closing_store_id"), "spend", "elsewhere")
             .join(receiving.select("customer", F.col("store_id").alias("receiving_store_id"), F.col("spend").alias("there")), "customer")
             .where("closing_store_id <> receiving_store_id")
             .groupBy("closing_store_id", "receiving_store_id")
             .agg(F.count("customer").alias("customers"),
                  F.sum(F.col("spend").cast("double") * F.col("there").cast("double") / F.col("elsewhere").cast("double")).alias("moved_revenue_kes")))
    stays = leaving.where("elsewhere > 0").select("store_id", (-F.col("spend")).alias("spend"), F.lit(-1).alias("n"))
    sums = lambda df, n: df.select("store_id", "spend", n.alias("n"))
    lost = (sums(revenue, F.col("customer").isNotNull().cast("int")).unionByName(stays).groupBy(F.col("store_id").alias("closing_store_id"))
            .agg(F.sum("n").alias("customers"), F.sum("spend").cast("double").alias("moved_revenue_kes"))
            .withColumn("receiving_store_id", F.lit(None).cast("string")))
    whole = revenue.groupBy(F.col("store_id").alias("closing_store_id")).agg(F.sum("spend").cast("double").alias("whole"))
    return moved.unionByName(lost).join(whole, "closing_store_id").select(
        "closing_store_id", "receiving_store_id", "customers", "moved_revenue_kes",
        F.when(F.col("whole") != 0, F.col("moved_revenue_kes") / F.col("whole")).alias("revenue_share"))


#: Precision of each monthly indicator; a value too wide for it counts as missing.
INDICATORS = dict.fromkeys((
    "gdp_growth_rate", "inflation_rate", "unemployment_rate", "consumer_confidence_index", "retail_sales_index",
    "business_confidence_index", "commercial_rent_growth", "retail_vacancy_rate"), 5) | {"avg_fuel_price_kes": 18, "usd_kes_exchange_rate": 18}


def _registrations(text: Column) -> Column:
    count = to_int(squeeze(text), "bigint")
    return F.when(count.isNotNull(), F.greatest(count, F.lit(0))).try_cast("int")


def indicator_correlations(raw_economic: DataFrame, pos: DataFrame) -> DataFrame:
    """Pearson correlation of each two monthly series: eleven indicators and the chain's revenue, by county and month.

    Unlike in the cleaned table, a missing indicator stays missing here, so it
    can't pass for a 0.  Rows that repeat count once.  All pairs are computed in
    one pass, and an empty table still gives a row for each.
    """
    months = raw_economic.select(
        county_key("county").alias("county"), "year_month",
        *[to_decimal(squeeze(c), width, 2).alias(c) for c, width in INDICATORS.items()],
        _registrations(F.col("new_business_registrations")).alias("new_business_registrations")).distinct()
    sales = (pos.groupBy(county_key("store_county").alias("county"), F.date_format("transaction_date", "yyyy-MM").alias("year_month"))
             .agg(F.sum("final_price_kes").alias("revenue_kes")))
    series = months.join(sales, ["county", "year_month"], "left")
    pairs = list(combinations(sorted([*INDICATORS, "new_business_registrations", "revenue_kes"]), 2))
    value = lambda c: F.col(c).cast("double")
    counted = series.agg(*[F.count(F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), 1)).alias(f"n_{k}") for k, (a, b) in enumerate(pairs)],
                         *[F.corr(value(a), value(b)).alias(f"r_{k}") for k, (a, b) in enumerate(pairs)])
    known = lambda k: F.when((F.col(f"n_{k}") > 1) & ~F.isnan(f"r_{k}"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"r_{k}"))))
    rows = F.array(*[F.struct(F.lit(a).alias("series_a"), F.lit(b).alias("series_b"), F.col(f"n_{k}").alias("observations"),
                              known(k).alias("correlation")) for k, (a, b) in enumerate(pairs)])
    return counted.select(F.inline(rows))
