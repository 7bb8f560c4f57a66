"""Silver jobs: type, clean and repair each raw extract.

Each job takes the raw DataFrame (all strings, selected by name) and returns
the typed table.  ``load_ts`` stamps ``load_timestamp``; a pipeline passes one
literal per run so all ten tables share it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from sitewise.functions import codes
from sitewise.functions.parse import (MONEY_MAX, county_key, int_or, money, money_value,
                                      number_or, parse_date, parse_timestamp, squeeze,
                                      to_decimal, to_int, trim_ws)
from sitewise.operators.dedup import ascending_all, drop_marked_duplicates, keep_first
from sitewise.operators.fill import fill_from_predecessor, fill_running_mean
from sitewise.operators.membership import mark_members
from sitewise.sources.raw import RAW_COLUMNS

DEFAULT_AS_OF = dt.date(2025, 12, 31)

# Time given to a sale line whose date still does not parse after filling.
FALLBACK_SALE_TS = "2023-01-01 07:00:00"


def stamp(load_ts) -> Column:
    """The load timestamp column: the given instant, or the query's current time."""
    if load_ts is None:
        return F.current_timestamp().alias("load_timestamp")
    if isinstance(load_ts, Column):
        return load_ts.cast("timestamp").alias("load_timestamp")
    return F.lit(load_ts).cast("timestamp").alias("load_timestamp")


def strict(c: str | Column, dtype: str, what: str) -> Column:
    """Cast text strictly: a non-null value that does not convert fails the job."""
    c = F.col(c) if isinstance(c, str) else c
    value = trim_ws(c).try_cast(dtype)
    failure = F.raise_error(F.concat(F.lit(f"cannot convert {what}: '"),
                                     F.coalesce(c, F.lit("")), F.lit("'")))
    return F.when(c.isNotNull() & value.isNull(), failure.cast(dtype)).otherwise(value)


def trimmed_or(c: str, default: str) -> Column:
    return trim_ws(F.coalesce(F.col(c), F.lit(default)))


# --------------------------------------------------------------------------- crm

def clean_crm(raw: DataFrame, load_ts=None) -> DataFrame:
    """One typed row per customer.

    Drops null ids and ids ending in DUP; exact repeated rows count once (the
    first row in raw-value order is kept per id).  Phone and email get
    placeholder defaults, dates parse from their first ten characters and
    numeric fields default to 0 without range repair.
    """
    cols = RAW_COLUMNS["crm"]
    df = drop_marked_duplicates(raw, "customer_id", "suffix")
    df = keep_first(df, ["customer_id"], ascending_all(cols))
    return df.select(
        "customer_id", "first_name", "last_name", "gender",
        F.coalesce("phone", F.lit("unknown")).alias("phone"),
        F.coalesce("email", F.lit("email@unknown")).alias("email"),
        "county", "area", "customer_segment",
        parse_date("registration_date").alias("registration_date"),
        "customer_status",
        parse_date("last_purchase_date").alias("last_purchase_date"),
        int_or("purchase_frequency_monthly", 0).alias("purchase_frequency_monthly"),
        number_or("avg_transaction_value_kes", 0, 18, 2).alias("avg_transaction_value_kes"),
        number_or("lifetime_value_kes", 0, 18, 2).alias("lifetime_value_kes"),
        "preferred_store_format", "communication_preferences",
        number_or("feedback_score", 0, 3, 1).alias("feedback_score"),
        "data_source",
        parse_date("extracted_date").alias("extracted_date"),
        to_int(squeeze("record_version")).alias("record_version"),
        stamp(load_ts))


# ---------------------------------------------------------------------- products

def clean_products(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF, load_ts=None) -> DataFrame:
    """Typed catalogue, one row per input row (marked copies are kept).

    Text is defaulted and trimmed; prices are floored at 0, stock held to the
    INT range, margin and popularity held to their column widths.
    """
    money_cap = dict(low=0, high=MONEY_MAX, parse=(38, 10))
    return raw.select(
        trimmed_or("product_id", "UNKNOWN").alias("product_id"),
        trimmed_or("product_name", "Unknown").alias("product_name"),
        trimmed_or("category", "General").alias("category"),
        trimmed_or("subcategory", "General").alias("subcategory"),
        trimmed_or("brand", "Generic").alias("brand"),
        trimmed_or("supplier", "Unknown").alias("supplier"),
        number_or("unit_cost_kes", 0, 18, 2, **money_cap).alias("unit_cost_kes"),
        number_or("retail_price_kes", 0, 18, 2, **money_cap).alias("retail_price_kes"),
        number_or("margin_percentage", 0, 5, 2, low="-999.99", high="999.99",
                  parse=(10, 4)).alias("margin_percentage"),
        int_or("stock_level", 0, 0, 2147483647).alias("stock_level"),
        int_or("reorder_point", 0, 0, 2147483647).alias("reorder_point"),
        trimmed_or("seasonality", "Year-round").alias("seasonality"),
        number_or("popularity_score", 0, 3, 2, low=0, high="9.99",
                  parse=(10, 4)).alias("popularity_score"),
        trimmed_or("data_source", "bronze.products_raw").alias("data_source"),
        F.coalesce(parse_date("extracted_date"), F.lit(as_of)).alias("extracted_date"),
        stamp(load_ts))


# ---------------------------------------------------------------------------- hr

def clean_hr(raw: DataFrame, wrap_midnight: bool = False, load_ts=None) -> DataFrame:
    """One typed row per employee.

    Drops null ids and ids containing DUP.  Among rows of one id the highest
    record version wins, then the row smallest in its raw values.  Gender,
    salary, rating, overtime and shift hours are normalised from their many
    raw spellings.
    """
    cols = RAW_COLUMNS["hr"]
    version = F.greatest(F.coalesce(to_int(squeeze("record_version")), F.lit(1)), F.lit(1))
    df = drop_marked_duplicates(raw, "employee_id", "contains").withColumn("_version", version)
    df = keep_first(df, ["employee_id"], [F.col("_version").desc()] + ascending_all(cols))
    blank_ok = ["first_name", "last_name", "department", "job_title", "education_level",
                "store_id", "shift"]
    text = {c: trimmed_or(c, "").alias(c) for c in blank_ok}
    return df.select(
        "employee_id", text["first_name"], text["last_name"],
        codes.gender("gender").alias("gender"),
        codes.text_or_unknown("county").alias("county"),
        codes.text_or_unknown("town").alias("town"),
        parse_date("hiredate").alias("hiredate"),
        text["department"], text["job_title"], text["education_level"],
        money("salary").alias("salary"),
        codes.rating("performance_rating").alias("performance_rating"),
        codes.overtime("overtime", "salary").alias("overtime"),
        text["store_id"], text["shift"],
        codes.shift_hours("shift_hours", wrap_midnight).alias("shift_hours"),
        parse_date("birthdate").alias("birthdate"),
        parse_date("termdate").alias("termdate"),
        F.coalesce("data_source", F.lit("HR_System")).alias("data_source"),
        parse_date("extracted_date").alias("extracted_date"),
        F.col("_version").cast("int").alias("record_version"),
        stamp(load_ts))


# ------------------------------------------------------------------------ stores

def clean_stores(raw: DataFrame, load_ts=None) -> DataFrame:
    """Typed own-store list; a size that is not an integer fails the job."""
    return raw.select(
        "store_id", "store_name", "county", "format",
        strict(F.when(trim_ws("size_sqm").rlike(r"^[+-]?[0-9]+$"), F.col("size_sqm"))
               .otherwise(F.concat(F.coalesce("size_sqm", F.lit("")), F.lit("?"))),
               "int", "stores.size_sqm").alias("size_sqm"),
        stamp(load_ts))


# ---------------------------------------------------------------------- counties

def clean_counties(raw: DataFrame, load_ts=None) -> DataFrame:
    """Typed county demographics with recomputed density and bounded scores.

    Density is recomputed as population / area (the stated figure is ignored);
    road, transport and security scores default to 5 and are held to 1..10.
    """
    def num(c, p, s, default=0, **kw):
        return number_or(c, default, p, s, strip="trim", **kw)

    def score(c):
        return num(c, 3, 1, default=5, low=1, high=10)

    population_parsed = to_int(trim_ws("population_2023"))
    area_parsed = to_decimal(trim_ws("area_sqkm"), 18, 2)
    density = F.when(population_parsed.isNotNull() & area_parsed.isNotNull() & (area_parsed != 0),
                     F.round(population_parsed.cast("decimal(20,0)") / area_parsed, 2))
    tourists = F.coalesce(to_decimal(trim_ws("tourist_arrivals_annual")), F.lit(0))
    return raw.select(
        "county_id", "county_name",
        F.coalesce(population_parsed, F.lit(0)).alias("population_2023"),
        num("area_sqkm", 18, 2).alias("area_sqkm"),
        F.coalesce(density, F.lit(0)).cast("decimal(18,2)").alias("population_density_psqkm"),
        num("poverty_rate", 5, 2).alias("poverty_rate"),
        num("unemployment_rate", 5, 2).alias("unemployment_rate"),
        num("avg_household_income_kes", 18, 2).alias("avg_household_income_kes"),
        num("urbanization_rate", 5, 2).alias("urbanization_rate"),
        num("literacy_rate", 5, 2).alias("literacy_rate"),
        score("road_infrastructure_score").alias("road_infrastructure_score"),
        score("public_transport_score").alias("public_transport_score"),
        num("internet_penetration", 5, 2).alias("internet_penetration"),
        num("commercial_rent_kes_psqm", 18, 2).alias("commercial_rent_kes_psqm"),
        int_or("business_registration_days", 0, strip="trim").alias("business_registration_days"),
        score("security_index").cast("int").alias("security_index"),
        F.coalesce((tourists * 1000).try_cast("int"), F.lit(0)).alias("tourist_arrivals_annual"),
        num("latitude", 10, 6).alias("latitude"),
        num("longitude", 10, 6).alias("longitude"),
        "major_towns", "competitor_counts_json",
        stamp(load_ts))


# --------------------------------------------------------------------- locations

def clean_locations(raw: DataFrame, load_ts=None) -> DataFrame:
    """Candidate sites: fill missing coordinates, rekey, repair traffic outliers.

    A coordinate that does not parse takes the nearest earlier site's value
    (greatest smaller raw id in the same county, both coordinates valid) plus
    a small offset, else 0.  Ids are then widened to four county letters so
    ids that collided across counties become unique.
    """
    lat = to_decimal(trim_ws("latitude"), 10, 6)
    lon = to_decimal(trim_ws("longitude"), 10, 6)
    df = raw.withColumn("_lat", lat).withColumn("_lon", lon)
    df = fill_from_predecessor(df, county_key("county"), "location_id",
                               F.col("_lat").isNotNull() & F.col("_lon").isNotNull(),
                               ["_lat", "_lon"])
    traffic_text = trim_ws("estimated_daily_traffic")
    traffic = to_int(traffic_text)
    county_text = trim_ws("county")
    new_id = F.concat(F.lit("LOC-"), F.upper(F.substring(county_text, 1, 4)), F.lit("-"),
                      F.substring("location_id", 9, 10))

    def int0(c):
        return F.coalesce(to_int(trim_ws(c)), F.lit(0)).alias(c)

    return df.select(
        new_id.alias("location_id"), "county", "site_name",
        F.coalesce("_lat", F.col("_prev__lat") + F.lit(0.000034).cast("decimal(10,6)"),
                   F.lit(0)).cast("decimal(10,6)").alias("latitude"),
        F.coalesce("_lon", F.col("_prev__lon") + F.lit(0.000134).cast("decimal(10,6)"),
                   F.lit(0)).cast("decimal(10,6)").alias("longitude"),
        int0("visibility_score"), int0("accessibility_score"),
        F.when(traffic.isNull(), F.lit(0))
         .when(traffic > 1000, F.coalesce(to_int(F.substring(traffic_text, 1, 3)), F.lit(0)))
         .otherwise(traffic).cast("int").alias("estimated_daily_traffic"),
        int0("parking_capacity"), "zoning",
        number_or("property_size_sqm", 0, 18, 2, strip="trim").alias("property_size_sqm"),
        "building_condition", int0("competition_within_1km"), "complementary_businesses",
        parse_date("last_survey_date").alias("last_survey_date"), "data_source",
        stamp(load_ts))


# ---------------------------------------------------------------------- economic

ECONOMIC_INDICATORS = ["gdp_growth_rate", "inflation_rate", "unemployment_rate",
                       "consumer_confidence_index", "retail_sales_index",
                       "business_confidence_index"]
IMPUTED_INDICATORS = ["gdp_growth_rate", "inflation_rate", "unemployment_rate"]


def clean_economic(raw: DataFrame, impute: str = "zero", load_ts=None) -> DataFrame:
    """Typed monthly county indicators, one row per input row.

    ``impute='zero'`` (default) turns a missing indicator into 0.
    ``impute='running_mean'`` gives a missing GDP growth, inflation or
    unemployment figure the mean of the county's known values up to and
    including its month.
    """
    if impute not in ("zero", "running_mean"):
        raise ValueError(f"unknown impute mode {impute!r}")
    county = trim_ws("county")
    county = F.when(county == "", F.lit(None).cast("string")).otherwise(
        F.concat(F.upper(F.substring(county, 1, 1)), F.lower(F.substring(county, 2, 1 << 30))))

    def ind(c):
        if impute == "running_mean" and c in IMPUTED_INDICATORS:
            return to_decimal(squeeze(c), 5, 2).alias(c)
        return number_or(c, 0, 5, 2).alias(c)

    df = raw.select(
        county.alias("county"), "year_month",
        int_or("year", 0).alias("year"), int_or("month", 0).alias("month"),
        *[ind(c) for c in ECONOMIC_INDICATORS],
        int_or("new_business_registrations", 0, low=0).alias("new_business_registrations"),
        number_or("commercial_rent_growth", 0, 5, 2).alias("commercial_rent_growth"),
        number_or("retail_vacancy_rate", 0, 5, 2).alias("retail_vacancy_rate"),
        number_or("avg_fuel_price_kes", 0, 18, 2).alias("avg_fuel_price_kes"),
        number_or("usd_kes_exchange_rate", 0, 18, 2).alias("usd_kes_exchange_rate"),
        parse_date("data_collection_date").alias("data_collection_date"),
        "data_source", stamp(load_ts))
    if impute == "running_mean":
        df = fill_running_mean(df, IMPUTED_INDICATORS, F.col("county"),
                               [F.col("year"), F.col("month")])
    return df


# ------------------------------------------------------------------- competitors

def clean_competitors(raw: DataFrame, load_ts=None) -> DataFrame:
    """Typed rival chain profiles; a value that does not convert fails the job."""
    return raw.select(
        "competitor_id", "competitor_name", "competitor_type",
        strict("year_founded", "int", "competitors.year_founded").alias("year_founded"),
        strict("total_stores", "int", "competitors.total_stores").alias("total_stores"),
        strict("estimated_market_share", "decimal(5,2)",
               "competitors.estimated_market_share").alias("estimated_market_share"),
        strict("avg_store_revenue_kes_monthly", "decimal(18,2)",
               "competitors.avg_store_revenue_kes_monthly").alias("avg_store_revenue_kes_monthly"),
        "positioning", "target_demographic",
        strict("pricing_index", "decimal(5,2)", "competitors.pricing_index").alias("pricing_index"),
        "store_formats", "key_strengths", "key_weaknesses",
        strict("last_updated", "date", "competitors.last_updated").alias("last_updated"),
        "data_source", stamp(load_ts))


def clean_competitor_stores(raw: DataFrame, load_ts=None) -> DataFrame:
    """Rival stores: marked copies dropped, sizes repaired, scores bounded, flags normalised."""
    df = drop_marked_duplicates(raw, "store_id", "contains")
    size_text = trim_ws("store_size_sqm")
    size = to_int(size_text)
    revenue = money_value("estimated_monthly_revenue_kes", currency="ksh")
    return df.select(
        trimmed_or("store_id", "").alias("store_id"),
        trimmed_or("competitor_id", "").alias("competitor_id"),
        codes.text_or_unknown("county").alias("county"),
        codes.text_or_unknown("town").alias("town"),
        F.when(size.isNull() | (size < 0), F.lit(0))
         .when(size > 10000, F.coalesce(to_int(F.substring(size_text, 1, 3)), F.lit(0)))
         .otherwise(size).cast("int").alias("store_size_sqm"),
        trimmed_or("store_format", "Standard").alias("store_format"),
        parse_date("opening_date").alias("opening_date"),
        F.coalesce(revenue.try_cast("decimal(18,2)"), F.lit(0)).cast("decimal(18,2)")
         .alias("estimated_monthly_revenue_kes"),
        int_or("estimated_daily_customers", 100, 0, 10000).alias("estimated_daily_customers"),
        int_or("location_score", 5, 1, 10).alias("location_score"),
        codes.yes_no("parking_available").alias("parking_available"),
        codes.yes_no("has_delivery").alias("has_delivery"),
        parse_date("last_verified").alias("last_verified"),
        trimmed_or("data_source", "competitor_stores_raw").alias("data_source"),
        stamp(load_ts))


# --------------------------------------------------------------------------- pos

POS_MONEY = ["unit_price_kes", "total_price_kes", "discount_kes", "final_price_kes"]


def _mark_repairs(lines: DataFrame) -> DataFrame:
    """Tell which lines take part in repairs.

    ``_repeated``: the line item stands in several lines.  ``_faulty``: that, or the
    line lacks a date or customer.  ``_repair``: it is faulty, or may lend a date or
    customer to another line of its transaction.
    """
    # 40 bits of the hash tell items apart well enough to find those in need of a closer look, and are less to move.
    item = F.xxhash64("line_item_id").bitwiseAND(F.lit((1 << 40) - 1))
    repeated = lines.groupBy(item.alias("item")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    lacking = F.col("transaction_date").isNull() | F.col("customer_id").isNull()
    lines = mark_members(lines, F.col("transaction_id"), lines.where(lacking), F.col("transaction_id"), "_lends")
    return (mark_members(lines, item, repeated, F.col("item"), "_repeated").withColumn("_faulty", F.col("_repeated") | lacking)
            .withColumn("_repair", F.col("_faulty") | F.col("_lends")).drop("_lends"))


def _repair_lines(lines: DataFrame, cols: list[str]) -> DataFrame:
    """The faulty ones among marked lines, one per line item, with ``_filled_date`` and ``_cust``, the filled customer.

    Plan: lines are shuffled once, by transaction, and sorted once.  Those that
    only lend a date or customer are moved without their other columns.  Which
    transaction a repeated line item is kept from is found first, from its dates and
    transaction ids alone, and sent there as a mark that sorts right before
    the item's first copy: the row after a mark is the one to keep.
    """
    lent = ["transaction_id", "line_item_id", "transaction_date", "customer_id"]
    order = ["transaction_date"] + [c for c in cols if c not in ("transaction_id", "line_item_id", "transaction_date")]
    # Struct comparison is field by field with nulls first: the tie-break order.
    marks = (lines.where("_repeated").groupBy("line_item_id").agg(F.min(F.struct("transaction_date", "transaction_id")).alias("_k"))
             .select("_k.transaction_id", "line_item_id", F.lit(True).alias("_repeated"), F.lit(True).alias("_mark")))
    df = lines.where("_repair").select(*[c if c in lent else F.when(F.col("_faulty"), F.col(c)).alias(c) for c in cols],
                                       "_repeated", "_faulty", F.lit(False).alias("_mark")).unionByName(marks, allowMissingColumns=True)
    in_tx = Window.partitionBy("transaction_id").orderBy(F.col("line_item_id"), F.col("_mark").desc(), *ascending_all(order))
    whole_tx = in_tx.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    df = (df.withColumns({"_first": F.lag("_mark").over(in_tx), "_tx_date": F.max("transaction_date").over(whole_tx)})
          .where("_first or not _repeated"))
    # Lines without a transaction id share no transaction to take a date from.
    df = df.withColumn("_filled_date", F.coalesce("transaction_date", F.when(F.col("transaction_id").isNotNull(), F.col("_tx_date"))))
    by_line = Window.partitionBy("transaction_id").orderBy("line_item_id")
    df = df.withColumn("_cust", F.substring("customer_id", 1, 15))
    df = df.withColumn("_cust", F.coalesce(F.col("_cust"), F.lag("_cust").over(by_line),
                                           F.lead("_cust").over(by_line)))
    return df.where("_faulty").select(*cols, "_cust", "_filled_date")


def clean_pos(raw: DataFrame, load_ts=None) -> DataFrame:
    """Repair and type sale lines.

    In order: (1) a null sale date takes the greatest date text of its
    transaction, repeats included; (2) one row per line item, the one with the
    smallest original date text (null first), ties by the other raw columns;
    (3) the customer id is cut to 15 characters and a null one takes the
    previous line's value in its transaction, else the next line's; (4) money
    and quantity are cast strictly (a bad value fails the job) and quantity
    made absolute.  ``transaction_ts`` is the filled date text as a timestamp,
    with a fixed fallback when it still does not parse.

    Only lines with something to repair are moved, and what others of their
    transactions lend them; all other lines are typed where they are read.
    """
    cols = [c for c in RAW_COLUMNS["pos"] if c != "brand"]
    lines = _mark_repairs(raw.select(*cols))
    ready = lines.where(~F.col("_faulty")).select(*cols, F.substring("customer_id", 1, 15).alias("_cust"),
                                                  F.col("transaction_date").alias("_filled_date"))
    return _typed_lines(ready.unionByName(_repair_lines(lines, cols)), load_ts)


def _typed_lines(df: DataFrame, load_ts) -> DataFrame:
    ts = F.coalesce(parse_timestamp("_filled_date"),
                    F.to_timestamp(F.lit(FALLBACK_SALE_TS)))
    quantity = strict("quantity", "int", "pos.quantity")
    return df.select(
        "transaction_id",
        F.to_date(ts).alias("transaction_date"),
        ts.alias("transaction_ts"),
        "store_id", "store_county", "store_format",
        F.col("_cust").alias("customer_id"),
        "line_item_id", "product_id", "category", "subcategory", "product_name",
        strict("unit_price_kes", "decimal(18,2)", "pos.unit_price_kes").alias("unit_price_kes"),
        F.abs(quantity).alias("quantity"),
        strict("total_price_kes", "decimal(18,2)", "pos.total_price_kes").alias("total_price_kes"),
        strict("discount_kes", "decimal(18,2)", "pos.discount_kes").alias("discount_kes"),
        strict("final_price_kes", "decimal(18,2)", "pos.final_price_kes").alias("final_price_kes"),
        "payment_method", "staff_id", "shift", "data_source", "extracted_timestamp",
        stamp(load_ts))


SILVER_JOBS = {
    "crm": clean_crm,
    "products": clean_products,
    "hr": clean_hr,
    "stores": clean_stores,
    "gis_counties": clean_counties,
    "gis_locations": clean_locations,
    "economic": clean_economic,
    "competitors": clean_competitors,
    "competitor_stores": clean_competitor_stores,
    "pos": clean_pos,
}
