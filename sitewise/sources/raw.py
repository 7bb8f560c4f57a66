"""The eleven raw extracts and how to read them.

Every raw column is a nullable string holding the source text unchanged.
Columns are always selected by name, never by position, so an extract whose
column order differs from the declared list still lands in the right columns.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

# Declared column order of each raw extract (the bronze layout).
RAW_COLUMNS: dict[str, list[str]] = {
    "pos": [
        "transaction_id", "transaction_date", "store_id", "store_county", "store_format",
        "customer_id", "line_item_id", "product_id", "product_name", "category",
        "subcategory", "brand", "unit_price_kes", "quantity", "total_price_kes",
        "discount_kes", "final_price_kes", "payment_method", "staff_id", "shift",
        "data_source", "extracted_timestamp"],
    "crm": [
        "customer_id", "first_name", "last_name", "gender", "phone", "email", "county",
        "area", "customer_segment", "registration_date", "customer_status",
        "last_purchase_date", "purchase_frequency_monthly", "avg_transaction_value_kes",
        "lifetime_value_kes", "preferred_store_format", "communication_preferences",
        "feedback_score", "data_source", "extracted_date", "record_version"],
    "stores": ["store_id", "store_name", "county", "format", "size_sqm"],
    "products": [
        "product_id", "product_name", "category", "subcategory", "brand", "supplier",
        "unit_cost_kes", "retail_price_kes", "margin_percentage", "stock_level",
        "reorder_point", "seasonality", "popularity_score", "data_source", "extracted_date"],
    "hr": [
        "employee_id", "first_name", "last_name", "gender", "county", "town", "hiredate",
        "department", "job_title", "education_level", "salary", "performance_rating",
        "overtime", "store_id", "shift", "shift_hours", "birthdate", "termdate",
        "data_source", "extracted_date", "record_version"],
    "employee_shifts": [
        "shift_id", "employee_id", "store_id", "shift_date", "shift_type", "start_time",
        "end_time", "hours_worked", "overtime_hours", "data_source", "extracted_date"],
    "gis_counties": [
        "county_id", "county_name", "population_2023", "population_density_psqkm",
        "area_sqkm", "poverty_rate", "unemployment_rate", "avg_household_income_kes",
        "urbanization_rate", "literacy_rate", "road_infrastructure_score",
        "public_transport_score", "internet_penetration", "commercial_rent_kes_psqm",
        "business_registration_days", "security_index", "tourist_arrivals_annual",
        "latitude", "longitude", "major_towns", "competitor_counts_json",
        "data_collection_date", "data_source"],
    "gis_locations": [
        "location_id", "county", "site_name", "latitude", "longitude", "visibility_score",
        "accessibility_score", "estimated_daily_traffic", "parking_capacity", "zoning",
        "property_size_sqm", "building_condition", "competition_within_1km",
        "complementary_businesses", "last_survey_date", "data_source"],
    "competitors": [
        "competitor_id", "competitor_name", "competitor_type", "year_founded",
        "total_stores", "estimated_market_share", "avg_store_revenue_kes_monthly",
        "positioning", "target_demographic", "pricing_index", "store_formats",
        "key_strengths", "key_weaknesses", "last_updated", "data_source"],
    "competitor_stores": [
        "store_id", "competitor_id", "competitor_name", "county", "town", "store_size_sqm",
        "store_format", "opening_date", "estimated_monthly_revenue_kes",
        "estimated_daily_customers", "location_score", "parking_available", "has_delivery",
        "last_verified", "data_source"],
    "economic": [
        "county", "year_month", "year", "month", "gdp_growth_rate", "inflation_rate",
        "unemployment_rate", "consumer_confidence_index", "retail_sales_index",
        "business_confidence_index", "new_business_registrations", "commercial_rent_growth",
        "retail_vacancy_rate", "avg_fuel_price_kes", "usd_kes_exchange_rate",
        "data_collection_date", "data_source"],
}

RAW_TABLES = list(RAW_COLUMNS)

# Extracts whose absence only warns during a bronze load.
OPTIONAL_TABLES = ("products", "employee_shifts")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a layer folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def as_strings(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` by name, each as a string."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[name]])


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw extract stored as Parquet under ``root``."""
    return as_strings(spark.read.parquet(table_path(root, name)), name)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Each record of the CSV files at ``path`` as text, with is_header for the first of each file.

    A line break between quotes belongs to its record.  Files are split among
    tasks all the same: a line with an odd number of quotes opens or closes a
    quoted stretch, so counting such lines, first within each block of a file
    and then over its blocks, tells where records end.  Only the lines of
    records that hold line breaks are gathered.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("place"),
                     (F.length(F.regexp_replace("value", '[^"]+', "")) % 2).alias("odd")))
    blocks = (lines.groupBy("file", "block").agg(F.sum("odd").alias("inside"))
              .withColumn("before", F.coalesce(F.sum("inside").over(
                  Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    in_block = Window.partitionBy("file", "block").orderBy("place")
    counted = (lines.withColumn("so_far", F.sum("odd").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("is_header", (F.col("block") == 0) & (F.row_number().over(in_block) == 1))
               .join(blocks.select("file", "block", "before"), ["file", "block"])
               .withColumn("quotes", F.col("before") + F.col("so_far")))
    alone = (F.col("odd") == 0) & (F.col("quotes") % 2 == 0)
    parts = F.sort_array(F.collect_list(F.struct("block", "place", "value")))
    gathered = (counted.where(~alone).groupBy("file", F.expr("(quotes - 1) div 2").alias("stretch"))
                .agg(F.max("is_header").alias("is_header"), F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("value")))
    return (counted.where(alone).select("value", "is_header").unionByName(gathered.select("value", "is_header"))
            .select(F.regexp_replace("value", r"\r\z", "").alias("value"), "is_header"))


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw extract from CSV files with a header line.

    Columns are bound by header name, whatever their order, and every field is a
    string: an empty one, quoted or not, is null, and all other text stays as
    it is, with line breaks, backslashes and outer spaces.  Files of one
    extract must have the same header, in one line; another one, or a record with a wrong
    number of fields, stops the job.  Empty lines between records are skipped.
    """
    options = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "mode": "FAILFAST", "maxCharsPerColumn": "-1"}
    records = csv_records(spark, path)
    first = spark.read.option("lineSep", "\n").text(path).where("_metadata.file_block_start = 0").first()
    if first is None:
        raise ValueError(f"no header line in {path}")
    header = first.value.removesuffix("\r")
    names = next(csv.reader([header]))
    other = F.col("is_header") & (F.col("value") != header)
    rows = (records.where("value <> ''")
            .where(F.when(other, F.raise_error(F.lit(f"files with different headers in {path}")).cast("boolean")).otherwise(~F.col("is_header")))
            .select(F.from_csv("value", ", ".join(f"`{c}` string" for c in names), options).alias("row")).select("row.*"))
    return as_strings(rows.select([F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in names]), name)


def read_raw_csv_folder(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read extract ``name`` from ``<root>/<name>.csv`` (a file or a folder of files).

    Has the same signature as :func:`read_raw`, so it can be handed to the
    bronze load as its reader.
    """
    return read_raw_csv(spark, f"{root.rstrip('/')}/{name}.csv", name)


def read_table(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Any table as analysis input: a query's result as it is, a Parquet folder by its path, a catalogue table by its name."""
    if isinstance(source, DataFrame):
        return source
    return spark.read.parquet(source) if "/" in source else spark.table(source)
