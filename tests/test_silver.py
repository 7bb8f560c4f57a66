"""Silver jobs on small hand-built raw rows, odd rows included."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import Window, functions as F

from sitewise.plans import silver
from sitewise.sources.raw import RAW_COLUMNS

D = decimal.Decimal


def raw_frame(spark, table, rows):
    """Raw rows given as dicts; columns not mentioned are null."""
    cols = RAW_COLUMNS[table]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols))


def pos_line(tx, line, date="2024-05-01 10:00:00", cust="CUST-0000000001", **kw):
    base = dict(transaction_id=tx, line_item_id=f"{tx}-{line:03d}", transaction_date=date,
                store_id="STR-000001", store_county="Ambera", store_format="Hypermarket",
                customer_id=cust, product_id="PROD-0000001", product_name="P", category="C",
                subcategory="S", brand="B", unit_price_kes="10.00", quantity="1",
                total_price_kes="10.00", discount_kes="0.00", final_price_kes="10.00",
                payment_method="Cash", staff_id="CS-2020-CAS-0001", shift="Morning",
                data_source="POS", extracted_timestamp="2024-05-02 00:00:00.000000")
    base.update(kw)
    return base


def test_clean_pos_repairs_in_order(spark):
    rows = [
        pos_line("T1", 1, date=None, cust=None),
        pos_line("T1", 2, date="2024-05-03 09:00:00", cust="CUST-0000000007-DUP"),
        pos_line("T1", 2, date="2024-05-01 08:00:00", cust="CUST-0000000007-DUP"),  # repeat, earlier date
        pos_line("T1", 3, date="2024-05-03 09:00:00", cust=None, quantity="-2"),
        pos_line("T1", 4, date="2024-05-03 09:00:00", cust=None),
        pos_line("T2", 1, date=None, cust="ANONYMOUS"),
    ]
    out = silver.clean_pos(raw_frame(spark, "pos", rows))
    got = {r.line_item_id: r for r in out.collect()}
    assert len(got) == 5 and out.count() == 5
    # (1) null date took the transaction's greatest date text (repeats included)
    assert got["T1-001"].transaction_ts == dt.datetime(2024, 5, 3, 9, 0)
    # (2) the repeated line kept the row with the smallest original date
    assert got["T1-002"].transaction_date == dt.date(2024, 5, 1)
    # (3) customer cut to 15 characters; nulls filled one step from neighbours
    assert got["T1-002"].customer_id == "CUST-0000000007"
    assert got["T1-001"].customer_id == "CUST-0000000007"
    assert got["T1-003"].customer_id == "CUST-0000000007"
    assert got["T1-004"].customer_id is None
    # (4) absolute quantity; a transaction with no date at all falls back
    assert got["T1-003"].quantity == 2
    assert got["T2-001"].transaction_ts == dt.datetime(2023, 1, 1, 7, 0)
    assert got["T2-001"].customer_id == "ANONYMOUS"
    assert got["T1-001"].final_price_kes == D("10.00")


def test_only_transactions_to_repair_are_brought_together(spark):
    rows = [pos_line(f"T{i:03d}", n) for i in range(100) for n in (1, 2)]
    rows += [pos_line("NODATE", 1), pos_line("NODATE", 2, date=None), pos_line("NOCUST", 1, cust=None), pos_line("NOCUST", 2),
             pos_line("COPY", 1), pos_line("T000", 1, transaction_id="COPY"), pos_line(None, 1, line_item_id=None)]
    raw = raw_frame(spark, "pos", rows)
    marked = silver._mark_repairs(raw).where("_repair").select("transaction_id").distinct().collect()
    assert {r.transaction_id for r in marked} == {"NODATE", "NOCUST", "COPY", "T000"}
    # One copy of a line item remains, whichever transaction the copies are in.
    kept = silver.clean_pos(raw).groupBy("line_item_id").count()
    assert kept.count() == 206 and kept.where("count > 1").isEmpty()


def test_lines_that_only_lend_a_date_or_customer_are_not_rewritten(spark):
    # Made-up transactions: one lacks a date, one a customer, and one has a copied line but lacks nothing.
    rows = [pos_line("NODATE", 1, date=None), pos_line("NODATE", 2), pos_line("NOCUST", 1), pos_line("NOCUST", 2, cust=None),
            pos_line("COPY", 1), pos_line("COPY", 1), pos_line("COPY", 2), pos_line("WHOLE", 1)]
    raw = raw_frame(spark, "pos", rows)
    marked = silver._mark_repairs(raw)
    assert marked.where("_repair").count() == 6
    repaired = {r.line_item_id: r for r in silver._repair_lines(marked, raw.columns).collect()}
    assert set(repaired) == {"NODATE-001", "NOCUST-002", "COPY-001"}
    assert repaired["NODATE-001"]._filled_date == "2024-05-01 10:00:00"
    assert repaired["NOCUST-002"]._cust == "CUST-0000000001"
    assert silver.clean_pos(raw).count() == 7


def test_clean_pos_many_copies_of_one_line(spark):
    # Made-up heavy repeats of one line, with and without dates.
    rows = [pos_line("T9", 1, date=None)] * 40 + [pos_line("T9", 1, date="2024-01-02 00:00:00")] * 60
    rows += [pos_line("T9", 2, date="2024-03-04 05:06:07", cust=None)]
    out = {r.line_item_id: r for r in silver.clean_pos(raw_frame(spark, "pos", rows)).collect()}
    assert len(out) == 2
    # The null-dated copy sorts first and takes the transaction's greatest date.
    assert out["T9-001"].transaction_ts == dt.datetime(2024, 3, 4, 5, 6, 7)
    assert out["T9-002"].customer_id == "CUST-0000000001"


def test_clean_pos_keeps_a_line_of_several_transactions_once(spark):
    # Made-up lines: one item stands in three transactions, two of them with other lines; one has no transaction.
    rows = [pos_line("T1", 1, date="2024-05-02 10:00:00", line_item_id="L"), pos_line("T1", 2, cust=None),
            pos_line("T2", 1, date="2024-05-01 10:00:00", line_item_id="L", store_id="STR-000002"),
            pos_line("T2", 1, date="2024-05-01 10:00:00", line_item_id="L", store_id="STR-000001"),
            pos_line("T3", 1, date="2024-05-01 10:00:00", line_item_id="L"), pos_line("T3", 2, date=None),
            pos_line(None, 7, date=None, line_item_id="N"), pos_line(None, 8, line_item_id=None)]
    got = {r.line_item_id: r for r in silver.clean_pos(raw_frame(spark, "pos", rows)).collect()}
    assert set(got) == {"L", "T1-002", "T3-002", "N", None}
    assert (got["L"].transaction_id, got["L"].store_id) == ("T2", "STR-000001")
    assert got["T1-002"].customer_id is None  # its neighbour was kept from another transaction
    assert got["T3-002"].transaction_ts == dt.datetime(2024, 5, 1, 10, 0)
    assert got["N"].transaction_ts == dt.datetime(2023, 1, 1, 7, 0)


def test_clean_pos_fails_on_bad_money(spark):
    df = silver.clean_pos(raw_frame(spark, "pos", [pos_line("T1", 1, final_price_kes="12,50")]))
    with pytest.raises(Exception, match="final_price_kes"):
        df.collect()


def test_clean_stores_strict_size(spark):
    ok = silver.clean_stores(raw_frame(spark, "stores", [dict(store_id="S1", size_sqm=" 120 ")]))
    assert ok.first().size_sqm == 120
    bad = silver.clean_stores(raw_frame(spark, "stores", [dict(store_id="S1", size_sqm="12.5")]))
    with pytest.raises(Exception, match="size_sqm"):
        bad.collect()


def test_clean_crm_drops_marked_and_repeated(spark):
    # Made-up customer records for the test.
    rec = dict(customer_id="CUST-0000000001", first_name="A", last_name="B",
               registration_date="2023-04-05T00:00:00", last_purchase_date="N/A",
               purchase_frequency_monthly=" 4\r\n", lifetime_value_kes="abc",
               feedback_score="510.0", email=None, phone="   ")
    rows = [rec, dict(rec), dict(rec, customer_id="CUST-0000000001-DUP"), dict(rec, customer_id=None)]
    out = silver.clean_crm(raw_frame(spark, "crm", rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.registration_date, r.last_purchase_date) == (dt.date(2023, 4, 5), None)
    assert r.purchase_frequency_monthly == 4 and r.lifetime_value_kes == D("0.00")
    assert r.feedback_score == D("0.0")          # too wide for decimal(3,1)
    assert (r.email, r.phone) == ("email@unknown", "   ")


def test_clean_hr_picks_highest_version(spark):
    rows = [dict(employee_id="CS-2020-CAS-0001", first_name="Old", record_version="1",
                 salary="Ksh 45,000", overtime="Yes", shift_hours="22:00-06:00", gender=" f "),
            dict(employee_id="CS-2020-CAS-0001", first_name="New", record_version="2",
                 salary="-5", overtime="None", shift_hours="flexible", gender="1"),
            dict(employee_id="CS-2020-CAS-0002-DUP", first_name="X")]
    out = silver.clean_hr(raw_frame(spark, "hr", rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.first_name, r.record_version, r.salary, r.overtime) == ("New", 2, D("0.00"), D("0.00"))
    assert (r.gender, r.shift_hours, r.store_id, r.data_source) == ("Male", D("8.00"), "", "HR_System")


def test_clean_counties_density_and_scores(spark):
    rows = [dict(county_id="C1", county_name="HOMA BAY", population_2023="1000", area_sqkm="0",
                 road_infrastructure_score="150", public_transport_score="0.2",
                 security_index="7.9", tourist_arrivals_annual="2.5", poverty_rate="0.456"),
            dict(county_id="C2", county_name="x", population_2023="900", area_sqkm="3")]
    got = {r.county_id: r for r in silver.clean_counties(raw_frame(spark, "gis_counties", rows)).collect()}
    assert got["C1"].population_density_psqkm == D("0.00")
    assert got["C2"].population_density_psqkm == D("300.00")
    assert (got["C1"].road_infrastructure_score, got["C1"].public_transport_score) == (D("5.0"), D("1.0"))
    assert got["C1"].security_index == 7 and got["C1"].tourist_arrivals_annual == 2500
    assert got["C1"].poverty_rate == D("0.46")
    assert got["C2"].road_infrastructure_score == D("5.0")


def test_clean_locations_rekey_fill_and_traffic(spark):
    rows = [dict(location_id="LOC-NYA-0000001", county="Nyamira", latitude=None, longitude="36",
                 estimated_daily_traffic="45600"),
            dict(location_id="LOC-NYA-0000002", county="Nyamira", latitude="1", longitude="36",
                 estimated_daily_traffic="1000"),
            dict(location_id="LOC-NYA-0000003", county="NYAMIRA ", latitude="bad", longitude=None,
                 estimated_daily_traffic="1001"),
            dict(location_id="LOC-NYA-0000001", county="Nyandu", latitude="2", longitude="37")]
    got = {r.location_id: r for r in silver.clean_locations(raw_frame(spark, "gis_locations", rows)).collect()}
    assert set(got) == {"LOC-NYAM-0000001", "LOC-NYAM-0000002", "LOC-NYAM-0000003", "LOC-NYAN-0000001"}
    assert (got["LOC-NYAM-0000001"].latitude, got["LOC-NYAM-0000001"].longitude) == (D("0"), D("36"))
    assert (got["LOC-NYAM-0000003"].latitude, got["LOC-NYAM-0000003"].longitude) == (
        D("1.000034"), D("36.000134"))
    traffic = {k: v.estimated_daily_traffic for k, v in got.items()}
    assert traffic["LOC-NYAM-0000001"] == 456 and traffic["LOC-NYAM-0000002"] == 1000
    assert traffic["LOC-NYAM-0000003"] == 100


def test_clean_economic_impute_options(spark):
    rows = [dict(county="NYALO BAY", year_month="2023-01", year="2023", month="1", inflation_rate="4"),
            dict(county="Nyalo Bay ", year_month="2023-02", year="2023", month="2", inflation_rate=None),
            dict(county="nyalo bay", year_month="2023-03", year="2023", month="3", inflation_rate="8",
                 retail_sales_index="1081.5", new_business_registrations="-3")]
    raw = raw_frame(spark, "economic", rows)
    zero = {r.month: r for r in silver.clean_economic(raw).collect()}
    mean = {r.month: r for r in silver.clean_economic(raw, impute="running_mean").collect()}
    assert zero[1].county == "Nyalo bay"
    assert [zero[m].inflation_rate for m in (1, 2, 3)] == [D("4.00"), D("0.00"), D("8.00")]
    assert [mean[m].inflation_rate for m in (1, 2, 3)] == [D("4.00"), D("4.00"), D("8.00")]
    assert zero[3].retail_sales_index == D("0.00") and zero[3].new_business_registrations == 0


def test_clean_competitor_stores_rules(spark):
    rows = [dict(store_id="CST-1", competitor_id=" COMP-001 ", county="  kaveri HILLS", town=None,
                 store_size_sqm="17570", estimated_monthly_revenue_kes="Ksh 1,200.50",
                 estimated_daily_customers="abc", location_score="15", parking_available="y",
                 has_delivery=None, opening_date="2020-01-02T00:00:00"),
            dict(store_id="CST-2-DUP", competitor_id="COMP-001")]
    out = silver.clean_competitor_stores(raw_frame(spark, "competitor_stores", rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.competitor_id, r.county, r.town, r.store_size_sqm) == ("COMP-001", "Kaveri hills", "Unknown", 175)
    assert (r.estimated_monthly_revenue_kes, r.estimated_daily_customers, r.location_score) == (
        D("1200.50"), 100, 10)
    assert (r.parking_available, r.has_delivery, r.opening_date) == ("Yes", "Unknown", dt.date(2020, 1, 2))


def test_clean_products_bounds_and_defaults(spark):
    rows = [dict(product_id=" PROD-1 ", retail_price_kes="-999", unit_cost_kes="12,50",
                 popularity_score="37", margin_percentage="1500", stock_level="3000000000",
                 extracted_date="bad"),
            dict(product_id="PROD-1-DUP", category=None)]
    out = {r.product_id: r for r in silver.clean_products(raw_frame(spark, "products", rows)).collect()}
    r = out["PROD-1"]
    assert (r.retail_price_kes, r.unit_cost_kes, r.popularity_score) == (D("0.00"), D("0.00"), D("9.99"))
    assert (r.margin_percentage, r.stock_level, r.extracted_date) == (
        D("999.99"), 2147483647, silver.DEFAULT_AS_OF)
    assert out["PROD-1-DUP"].category == "General"


def test_clean_competitors_strict(spark):
    good = raw_frame(spark, "competitors", [dict(competitor_id="C1", year_founded="2001",
                                                 total_stores="3", estimated_market_share="9.86",
                                                 avg_store_revenue_kes_monthly="100.5",
                                                 pricing_index="1.1", last_updated="2025-06-22")])
    assert silver.clean_competitors(good).first().pricing_index == D("1.10")
    bad = raw_frame(spark, "competitors", [dict(competitor_id="C1", year_founded="two")])
    with pytest.raises(Exception, match="year_founded"):
        silver.clean_competitors(bad).collect()


def test_silver_on_odd_tables_keeps_keys_unique(spark, data_root):
    from sitewise import jobs
    odd = f"{data_root}/odd"
    for name, key in [("clean_crm", "customer_id"), ("clean_hr", "employee_id"),
                      ("clean_locations", "location_id"), ("clean_competitor_stores", "store_id")]:
        df = getattr(jobs, name)(spark, odd)
        assert df.count() == df.select(key).distinct().count(), name
    pos = jobs.clean_pos(spark, odd)
    assert pos.count() == pos.select("line_item_id").distinct().count()
    raw_ids = jobs.raw(spark, odd, "pos").select("line_item_id").distinct().count()
    assert pos.count() == raw_ids
    assert pos.filter(F.col("transaction_ts").isNull() | (F.col("quantity") < 0)).count() == 0


def test_clean_locations_fill_matches_a_window_on_a_large_county(spark):
    n = 1_000_000
    missing = F.xxhash64("id") % 3 == 0
    raw = spark.range(n).select(
        F.format_string("LOC-NYA-%07d", "id").alias("location_id"), F.lit("Nyamira").alias("county"),
        F.when(missing, None).otherwise(F.format_string("%d.5", F.col("id") % 80)).alias("latitude"),
        F.lit("36").alias("longitude"),
        *[F.concat(F.lit(f"{c} "), F.col("id")).alias(c) for c in RAW_COLUMNS["gis_locations"]
          if c not in ("location_id", "county", "latitude", "longitude")])
    got = silver.clean_locations(raw).select(F.substring("location_id", -7, 7).cast("long").alias("id"), "latitude")
    last = F.last(F.when(~missing, F.col("id") % 80 + 0.5), ignorenulls=True).over(
        Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1))
    want = spark.range(n).select("id", missing.alias("filled"), last.alias("earlier"))
    filled = got.join(want, "id").where("filled and earlier is not null")
    assert filled.count() > n / 4
    assert filled.where(F.abs(F.col("latitude") - F.col("earlier")) > 0.01).count() == 0


def test_values_too_large_for_a_column_take_the_default(spark):
    huge = "3000000000"
    crm = silver.clean_crm(raw_frame(spark, "crm", [dict(customer_id="CUST-1", purchase_frequency_monthly=huge)])).first()
    assert crm.purchase_frequency_monthly == 0
    economic = silver.clean_economic(raw_frame(spark, "economic", [
        dict(county="Nyamira", year_month="2024-01", year="2024", month="1", new_business_registrations=huge)])).first()
    assert economic.new_business_registrations == 0
    hr = silver.clean_hr(raw_frame(spark, "hr", [
        dict(employee_id="CS-2019-CAS-0412", salary="9" * 25, overtime="Yes", shift_hours="5000", hiredate="2019-01-01")])).first()
    assert (hr.overtime, hr.shift_hours) == (0, 8)


def test_rival_revenue_knows_only_one_currency_word(spark):
    rows = [dict(store_id="A", estimated_monthly_revenue_kes="Ksh 45,000"),
            dict(store_id="B", estimated_monthly_revenue_kes="KES 45000")]
    got = silver.clean_competitor_stores(raw_frame(spark, "competitor_stores", rows)).collect()
    assert {r.store_id: r.estimated_monthly_revenue_kes for r in got} == {"A": 45000, "B": 0}
