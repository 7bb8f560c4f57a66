"""Operational reports: staffing, cashiers, categories, baskets, catalogue and shifts.

Sale-line reports aggregate with partial (map-side) aggregation, so a store
or cashier holding a large share of the lines does not concentrate work in
one task.  Rankings are over per-cashier or per-employee tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from sitewise.functions.parse import is_blank, parse_date, parse_timestamp, to_double, trim_ws
from sitewise.operators.ranking import global_row_number, top_k
from sitewise.operators.shares import value_shares
from sitewise.plans.silver import DEFAULT_AS_OF

# Shift names that are kept as they are, and those counted as night work.
KEPT_SHIFTS = ["Day", "Night", "Standard", "Off"]
NIGHT_SHIFTS = ["Midnight", "Late", "Double", "Unknown", "Invalid"]


def payment_shares(pos: DataFrame) -> DataFrame:
    """Count and share of sale lines per payment method."""
    return value_shares(pos, "payment_method")


def normalized_shift(c: str | Column) -> Column:
    t = trim_ws(F.col(c) if isinstance(c, str) else c)
    return (F.when(t.isin(KEPT_SHIFTS), t).when(t.isin(NIGHT_SHIFTS), F.lit("Night"))
             .otherwise(F.lit("Day")))


def active_roster(hr: DataFrame, as_of: dt.date = DEFAULT_AS_OF, job: str | None = "Cashier") -> DataFrame:
    """Active staff of ``job`` (None: of every job) per store and normalised shift, as of a cutoff date.

    Staff without a shift are left out.
    """
    as_of_lit = F.lit(as_of).cast("date")
    wanted = F.lit(True) if job is None else F.col("job_title") == job
    staff = hr.filter(wanted & ~is_blank("store_id")
                      & ~is_blank("shift")
                      & (F.col("termdate").isNull() | (F.col("termdate") > as_of_lit)))
    staff = staff.withColumn("shift_clean", normalized_shift("shift")).filter(
        F.col("shift_clean") != "Off")
    return (staff.groupBy("store_id", "shift_clean")
            .agg(F.sort_array(F.collect_set("employee_id")).alias("cashier_ids"))
            .withColumn("cashier_count", F.size("cashier_ids").cast("bigint")))


def staff_roster(hr: DataFrame, as_of: dt.date = DEFAULT_AS_OF, job: str | None = None) -> DataFrame:
    """Active store staff per store and job title, whatever their shift; ``job`` keeps one title."""
    active = F.col("termdate").isNull() | (F.col("termdate") > F.lit(as_of).cast("date"))
    wanted = F.lit(True) if job is None else F.col("job_title") == job
    return (hr.filter(~is_blank("store_id") & active & wanted).groupBy("store_id", "job_title")
            .agg(F.sort_array(F.collect_list("employee_id")).alias("employee_ids"))
            .withColumn("headcount", F.size("employee_ids").cast("bigint")))


def shift_coverage(roster: DataFrame) -> DataFrame:
    """Cashiers per shift, plus stores with any, day and night cover."""
    per_shift = roster.groupBy("shift_clean").agg(
        F.sum("cashier_count").cast("bigint").alias("cashiers"))
    stores = roster.agg(
        F.countDistinct("store_id").alias("STORES_ANY"),
        F.countDistinct(F.when(F.col("shift_clean") == "Day", F.col("store_id"))).alias("STORES_DAY"),
        F.countDistinct(F.when(F.col("shift_clean") == "Night", F.col("store_id"))).alias("STORES_NIGHT"))
    stacked = stores.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("shift_clean"), F.col(n).cast("bigint").alias("cashiers"))
        for n in ("STORES_ANY", "STORES_DAY", "STORES_NIGHT")])).alias("r")).select("r.*")
    return per_shift.unionByName(stacked)


def cashier_stats(pos: DataFrame) -> DataFrame:
    """Distinct transactions and sales per staff id (lines with a staff id)."""
    return (pos.filter(F.col("staff_id").isNotNull()).groupBy("staff_id")
            .agg(F.countDistinct("transaction_id").alias("transactions"),
                 F.sum("final_price_kes").cast("decimal(18,2)").alias("total_sales")))


def cashier_performance(pos: DataFrame) -> DataFrame:
    """Transactions, sales and modal shift per cashier, ranked by transactions."""
    staffed = pos.filter(F.col("staff_id").isNotNull())
    shifts = (staffed.groupBy("staff_id", "shift").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("staff_id")
              .agg(F.min_by("shift", F.struct(-F.col("n"), F.col("shift"))).alias("modal_shift")))
    df = cashier_stats(pos).join(shifts, "staff_id", "left")
    df = global_row_number(df, [F.col("transactions").desc(), F.col("staff_id").asc()], "rank")
    return df.select("staff_id", "transactions", "total_sales", "modal_shift",
                     F.col("rank").cast("int"))


def cashier_utilization(pos: DataFrame, roster: DataFrame) -> DataFrame:
    """How much of the active cashier pool serves transactions (one row)."""
    pool = roster.select(F.explode("cashier_ids").alias("staff_id")).distinct()
    used = cashier_stats(pos).join(pool, "staff_id", "left_semi")
    pool_size = pool.select(F.count(F.lit(1))).scalar()
    most = F.min_by(F.struct("staff_id", "transactions"),
                    F.struct(-F.col("transactions"), F.col("staff_id")))
    least = F.min_by(F.struct("staff_id", "transactions"),
                     F.struct(F.col("transactions"), F.col("staff_id")))
    return used.agg(
        F.count(F.lit(1)).alias("cashiers_used"),
        F.avg(F.col("transactions").cast("double")).alias("avg_transactions"),
        most.alias("_most"), least.alias("_least")).select(
        pool_size.cast("bigint").alias("pool_size"),
        F.col("cashiers_used").cast("bigint"),
        "avg_transactions",
        F.col("_most.staff_id").alias("most_active_cashier"),
        F.col("_most.transactions").cast("bigint").alias("most_active_transactions"),
        F.col("_least.staff_id").alias("least_active_cashier"),
        F.col("_least.transactions").cast("bigint").alias("least_active_transactions"))


def category_sales(pos: DataFrame) -> DataFrame:
    """Revenue, units and distinct transactions per product category."""
    return (pos.groupBy("category").agg(
        F.sum("final_price_kes").cast("decimal(18,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.countDistinct("transaction_id").alias("transactions"))
        .orderBy(F.col("revenue").desc(), F.col("category").asc_nulls_first()))


def best_sellers(pos: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products on the most sale lines, with their catalogue names."""
    counts = pos.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    top = top_k(counts, k, [F.col("lines").desc(), F.col("product_id").asc()])
    names = (products.groupBy("product_id")
             .agg(F.min("product_name").alias("catalogue_name")))
    return (top.join(names, "product_id", "left")
            .select(F.col("rank").cast("int"), "product_id", F.col("lines").cast("bigint"),
                    "catalogue_name"))


def hourly_traffic(raw_pos: DataFrame) -> DataFrame:
    """Sale lines and their share per hour of day, over timestamps that parse."""
    ts = parse_timestamp("transaction_date")
    valid = raw_pos.select(F.hour(ts).alias("hour")).filter(F.col("hour").isNotNull())
    counts = valid.groupBy("hour").agg(F.count(F.lit(1)).alias("lines"))
    total = valid.select(F.count(F.lit(1))).scalar()
    return counts.select(F.col("hour").cast("int"), F.col("lines").cast("bigint"),
                         (F.lit(100.0) * F.col("lines") / total).alias("percentage"))


def basket_kpis(pos: DataFrame) -> DataFrame:
    """Chain-wide sales, basket value, lines per basket and selling stores (one row)."""
    df = pos.agg(F.sum("final_price_kes").alias("total_sales"),
                 F.countDistinct("transaction_id").alias("transactions"),
                 F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("store_id").alias("stores_with_sales"))
    tx = F.nullif(F.col("transactions"), F.lit(0)).cast("double")
    return df.select(
        F.col("total_sales").cast("decimal(18,2)").alias("total_sales"),
        F.col("transactions").cast("bigint"),
        (F.col("total_sales").cast("double") / tx).alias("avg_basket_value"),
        (F.col("lines").cast("double") / tx).alias("avg_lines_per_transaction"),
        F.col("stores_with_sales").cast("bigint"))


def catalog_coverage(products: DataFrame, pos: DataFrame) -> DataFrame:
    """Per catalogue category, the share of products that ever sold."""
    sold = pos.select("product_id").distinct().withColumn("_sold", F.lit(True))
    df = products.join(sold, "product_id", "left")
    out = df.groupBy("category").agg(
        F.countDistinct("product_id").alias("catalogue_products"),
        F.countDistinct(F.when(F.col("_sold"), F.col("product_id"))).alias("sold_products"))
    return out.withColumn("coverage_pct", F.lit(100.0) * F.col("sold_products")
                          / F.nullif(F.col("catalogue_products"), F.lit(0)))


def allocate_basket_discount(pos: DataFrame, discounts: DataFrame) -> DataFrame:
    """Spread each basket-level discount over its lines in proportion to their final price.

    ``discounts`` has one row per transaction (``transaction_id``,
    ``basket_discount``).  Allocations round to 2 places; a basket whose total
    is 0 allocates 0 to every line.
    """
    lines = pos.select("line_item_id", "transaction_id", "final_price_kes").join(
        discounts.select("transaction_id",
                         F.col("basket_discount").cast("decimal(18,2)").alias("basket_discount_kes")),
        "transaction_id", "inner")
    total = F.sum("final_price_kes").over(Window.partitionBy("transaction_id"))
    share = F.when(total == 0, F.lit(0)).otherwise(
        F.col("basket_discount_kes") * F.col("final_price_kes") / total)
    return lines.select("line_item_id", "transaction_id", "final_price_kes", "basket_discount_kes",
                        F.round(share, 2).cast("decimal(18,2)").alias("allocated_discount_kes"))


def category_pricing(products: DataFrame) -> DataFrame:
    """Mean cost, price and margin and product count per category (marked copies included)."""
    return products.groupBy("category").agg(
        F.avg(F.col("unit_cost_kes").cast("double")).alias("avg_cost"),
        F.avg(F.col("retail_price_kes").cast("double")).alias("avg_price"),
        F.avg(F.col("margin_percentage").cast("double")).alias("avg_margin"),
        F.count(F.lit(1)).alias("product_count"))


def inventory_summary(products: DataFrame) -> DataFrame:
    """Catalogue-wide mean stock, variety, and inventory value.

    ``inventory_value`` is total stock times mean price, the figure the
    catalogue report has always shown; ``exact_inventory_value`` is the sum of
    stock times price per product.
    """
    df = products.agg(
        F.avg(F.col("stock_level").cast("double")).alias("avg_stock"),
        F.countDistinct("category").alias("categories"),
        F.countDistinct("subcategory").alias("subcategories"),
        F.countDistinct("brand").alias("brands"),
        F.sum(F.col("stock_level").cast("double")).alias("_stock"),
        F.avg(F.col("retail_price_kes").cast("double")).alias("_price"),
        F.sum(F.col("stock_level").cast("decimal(20,0)") * F.col("retail_price_kes")).alias("_exact"))
    return df.select("avg_stock", "categories", "subcategories", "brands",
                     (F.col("_stock") * F.col("_price")).alias("inventory_value"),
                     F.col("_exact").cast("decimal(38,2)").alias("exact_inventory_value"))


def worked_shifts(raw_shifts: DataFrame) -> DataFrame:
    """Shifts without marked copies (shift ids containing DUP) and rows that name no employee."""
    return raw_shifts.filter(~F.upper(F.coalesce("shift_id", F.lit(""))).contains("DUP")
                             & F.col("employee_id").isNotNull())


def employee_workload(raw_shifts: DataFrame) -> DataFrame:
    """Shifts, hours and overtime per employee, ranked by hours worked.

    Hour values that do not parse are ignored, negative ones kept.
    """
    df = worked_shifts(raw_shifts).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("shifts"),
        F.sum(to_double("hours_worked")).alias("total_hours"),
        F.sum(to_double("overtime_hours")).alias("total_overtime"))
    df = global_row_number(df, [F.col("total_hours").desc_nulls_last(),
                                F.col("employee_id").asc()], "busy_rank")
    return df.select("employee_id", F.col("shifts").cast("bigint"), "total_hours",
                     "total_overtime", F.col("busy_rank").cast("int"))


def staffing_summary(hr: DataFrame) -> DataFrame:
    """Head-office headcount and per-store staff, managers and the remainder as cashiers."""
    store = F.when(is_blank("store_id"), F.lit("HQ")).otherwise(F.col("store_id"))
    df = hr.groupBy(store.alias("store_id")).agg(
        F.count(F.lit(1)).alias("staff"),
        F.count(F.when(F.col("job_title") == "Store Manager", 1)).alias("_managers"))
    hq = F.col("store_id") == "HQ"
    managers = F.when(hq, F.lit(0)).otherwise(F.col("_managers"))
    cashiers = F.when(hq, F.lit(0)).otherwise(F.col("staff") - F.col("_managers"))
    return df.select("store_id", F.col("staff").cast("bigint"),
                     managers.cast("bigint").alias("managers"),
                     cashiers.cast("bigint").alias("cashiers"))


def labour_productivity(pos: DataFrame, raw_shifts: DataFrame) -> DataFrame:
    """Sales per hour worked, for each store and month with sales or shifts.

    Both inputs are summed to store and month before they meet.  They are
    stacked rather than joined, so rows without a store keep their sales.
    Shifts without a valid date are left out.
    """
    sales = pos.groupBy("store_id", F.trunc("transaction_date", "month").alias("month")).agg(
        F.countDistinct("transaction_id").alias("transactions"), F.sum("final_price_kes").alias("revenue_kes"))
    shifts = (worked_shifts(raw_shifts).withColumn("month", F.trunc(parse_date("shift_date"), "month"))
              .filter(F.col("month").isNotNull()).groupBy("store_id", "month")
              .agg(F.sum(to_double("hours_worked")).alias("worked_hours"), F.countDistinct("employee_id").alias("staff")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    both = sales.unionByName(shifts, allowMissingColumns=True).groupBy("store_id", "month").agg(
        total("worked_hours").cast("double").alias("worked_hours"), total("staff").cast("bigint").alias("staff"),
        total("transactions").cast("bigint").alias("transactions"),
        total("revenue_kes").cast("decimal(18,2)").alias("revenue_kes"))
    per_hour = lambda c: F.when(F.col("worked_hours") > 0, F.col(c).cast("double") / F.col("worked_hours"))
    return both.select("store_id", F.year("month").alias("year"), F.month("month").alias("month"), "worked_hours",
                       "staff", "transactions", "revenue_kes", per_hour("revenue_kes").alias("revenue_per_hour"),
                       per_hour("transactions").alias("transactions_per_hour"))
