"""Gold marts on small built silver tables, checking worked examples and ladders."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from sitewise.plans import mart_queries as mq
from sitewise.plans import marts

D = decimal.Decimal
AS_OF = dt.date(2025, 12, 31)

POS_SCHEMA = ("transaction_id string, transaction_date date, store_id string, store_county string, "
              "customer_id string, line_item_id string, quantity int, discount_kes decimal(18,2), "
              "final_price_kes decimal(18,2), payment_method string")
CRM_SCHEMA = ("customer_id string, county string, customer_segment string, preferred_store_format string, "
              "registration_date date, lifetime_value_kes decimal(18,2), purchase_frequency_monthly int, "
              "feedback_score decimal(3,1)")


def seven_customers(spark):
    """Customer k has k+1 transactions of 10*(k+1) each, last bought k days before as_of."""
    lines = []
    for k in range(7):
        for t in range(k + 1):
            lines.append((f"T{k}-{t}", AS_OF - dt.timedelta(days=k if t == 0 else k + 30),
                          "STR-1", "Ambera", f"C{k}", f"T{k}-{t}-001", 1, D("0"),
                          D(10 * (k + 1)), "Cash" if k % 2 else "M-Pesa"))
    lines.append(("TA", AS_OF, "STR-1", "Ambera", "ANONYMOUS", "TA-001", 1, D("0"), D("5"), "Cash"))
    lines.append(("TN", AS_OF, "STR-1", "Ambera", None, "TN-001", 1, D("0"), D("5"), "Cash"))
    crm = [(f"C{k}", "Ambera", "Budget", "Supermarket", dt.date(2024, 1, 31), D("1"), 1, D("5.0"))
           for k in range(7)]
    return spark.createDataFrame(lines, POS_SCHEMA), spark.createDataFrame(crm, CRM_SCHEMA)


def test_customer_value_tiles_scores_and_options(spark):
    pos, crm = seven_customers(spark)
    cv = {r.customer_id: r for r in marts.customer_value(pos, crm, AS_OF).collect()}
    assert set(cv) == {f"C{k}" for k in range(7)}
    # C0 is most recent; C6 has the most transactions and spend.
    assert [cv[f"C{k}"].recency_score for k in range(7)] == [1, 1, 2, 2, 3, 4, 5]
    assert [cv[f"C{k}"].frequency_score for k in range(7)] == [5, 4, 3, 2, 2, 1, 1]
    best = cv["C6"]
    assert (best.frequency_score, best.monetary_score) == (1, 1)
    assert cv["C3"].customer_tenure_months == 23
    assert cv["C0"].days_since_last_purchase == 0 and cv["C6"].churn_risk_flag is False
    # best_tile=5 flips the order: the busiest customer now scores 5.
    flipped = {r.customer_id: r for r in marts.customer_value(pos, crm, AS_OF, best_tile=5).collect()}
    assert (flipped["C6"].frequency_score, flipped["C6"].monetary_score) == (5, 5)


def test_customer_value_best_on_everything_is_bronze(spark):
    lines = [("T1", AS_OF, "S", "A", "C1", "T1-001", 1, D("0"), D("100"), "Cash")]
    lines += [(f"T2{i}", AS_OF - dt.timedelta(days=50), "S", "A", "C2", f"T2{i}-001", 1, D("0"), D("1"),
               "Cash") for i in range(1)]
    pos = spark.createDataFrame(lines, POS_SCHEMA)
    crm = spark.createDataFrame([(c, "A", "S", "F", None, D("0"), 0, D("0")) for c in ("C1", "C2")],
                                CRM_SCHEMA)
    cv = {r.customer_id: r for r in marts.customer_value(pos, crm, AS_OF).collect()}
    assert (cv["C1"].customer_value_score, cv["C1"].value_tier) == (D("20.00"), "Bronze")
    assert cv["C1"].customer_tenure_months is None


def store_inputs(spark):
    stores = spark.createDataFrame(
        [("S1", "One", " ambera", "Supermarket", 1), ("S2", "Two", "Ambera", "Mini-mart", 1),
         ("S3", "Three", "Dorana", "Express Store", 1)],
        "store_id string, store_name string, county string, format string, size_sqm int")
    lines = [("T1", AS_OF, "S1", "Ambera", "C1", "T1-001", 2, D("0"), D("1"), "Cash"),
             ("T2", AS_OF, "S2", "Ambera", "C1", "T2-001", 1, D("0"), D("2"), "Cash"),
             ("T3", AS_OF - dt.timedelta(days=40), "S3", "Dorana", "C2", "T3-001", 1, D("0"), D("4"), "Cash"),
             ("T0", dt.date(2023, 1, 5), "S1", "Ambera", "ANONYMOUS", "T0-001", 1, D("0"), D("9"), "Cash")]
    pos = spark.createDataFrame(lines, POS_SCHEMA)
    rivals = spark.createDataFrame(
        [("R1", "K1", "AMBERA", 100, D("5")), ("R2", "K1", "Ambera", 201, D("7"))],
        "store_id string, competitor_id string, county string, store_size_sqm int, "
        "estimated_monthly_revenue_kes decimal(18,2)")
    cv = spark.createDataFrame([("C1", D("40.00"), True), ("C2", D("60.00"), False)],
                               "customer_id string, customer_value_score decimal(5,2), "
                               "premium_customer_flag boolean")
    return pos, stores, rivals, cv


def test_store_performance_efficiency_and_gaps(spark):
    pos, stores, rivals, cv = store_inputs(spark)
    sp = {r.store_id: r for r in marts.store_performance(pos, stores, rivals, cv, AS_OF).collect()}
    # revenue per sqm 1, 2, 4: P90 = 3.6
    assert [sp[s].efficiency_score for s in ("S1", "S2", "S3")] == [D("27.78"), D("55.56"), D("100.00")]
    assert sp["S1"].opening_date == dt.date(2023, 1, 3)          # anonymous sale counts for opening
    assert sp["S1"].total_revenue_kes == D("1.00")               # but not for revenue
    assert sp["S1"].vs_county_average == D("-33.33")             # county mean includes itself
    assert (sp["S1"].competitors_in_county, sp["S1"].avg_competitor_size) == (2, D("150.00"))
    assert sp["S3"].at_risk_flag and sp["S3"].days_since_last_sale == 40
    assert sp["S1"].premium_customer_ratio == D("1.00")
    ranked = mq.most_efficient_stores(marts.store_performance(pos, stores, rivals, cv, AS_OF)).collect()
    assert [r.store_id for r in ranked] == ["S3", "S2", "S1"] and ranked[0].rank == 1


def dim_row(spark, **kw):
    base = dict(county_id="C1", county_name="Kaveri", population_2023=1000000,
                avg_household_income_kes=D("100000.00"), store_count=5, competitor_density=0,
                total_customers=1000, market_attractiveness_score=D("40.00"),
                expansion_priority="Low", latest_unemployment_rate=D("5.00"))
    base.update(kw)
    schema = ("county_id string, county_name string, population_2023 int, "
              "avg_household_income_kes decimal(12,2), store_count int, competitor_density int, "
              "total_customers int, market_attractiveness_score decimal(18,2), "
              "expansion_priority string, latest_unemployment_rate decimal(5,2)")
    return spark.createDataFrame([tuple(base[c.split()[0]] for c in schema.split(", "))], schema)


def test_market_gap_worked_example(spark):
    dc = dim_row(spark)
    pos = spark.createDataFrame([], POS_SCHEMA)
    r = marts.market_gap(dc, pos).first()
    assert r.store_coverage_gap == D("1.5000")
    assert r.estimated_new_stores_needed == 15
    assert r.opportunity_score == D("944.50")
    assert r.customer_penetration_gap == 299000
    assert r.recommended_action == "High Priority - Open New Store"
    assert r.competitive_intensity == "Low" and r.current_revenue_kes == D("0.00")


def test_competitive_intensity_worked_example(spark):
    dc = dim_row(spark, population_2023=100000, store_count=2)
    rivals = spark.createDataFrame([("R1", "K1", "kaveri", 250), ("R2", "K1", " Kaveri", 250)],
                                   "store_id string, competitor_id string, county string, "
                                   "store_size_sqm int")
    chains = spark.createDataFrame([("K1", "Chain One")], "competitor_id string, competitor_name string")
    r = marts.competitive_intensity(dc, rivals, chains).first()
    assert r.market_share_percentage == D("50.00")
    assert r.herfindahl_index == D("0.3750")
    assert r.competitive_intensity_score == D("18.60")
    assert r.entry_barrier_score == D("26.16")
    assert r.top_3_competitors == "Chain One (2)"
    # Intensity under 40, but a 50% share is not under 30 and rivals exist.
    assert r.recommended_strategy == "Selective Growth"
    alone = marts.competitive_intensity(dim_row(spark, store_count=0), rivals.limit(0), chains).first()
    assert (alone.top_3_competitors, alone.market_share_percentage) == ("No Competitors", D("0.00"))
    assert alone.recommended_strategy == "Enter - Low Competition"


def test_location_scoring_parking_cap_and_scale(spark):
    loc = spark.createDataFrame(
        [("L1", "Kaveri", 10, 10, 20, 100, D("600"), "Commercial", "Good")],
        "location_id string, county string, visibility_score int, accessibility_score int, "
        "parking_capacity int, estimated_daily_traffic int, property_size_sqm decimal(18,2), "
        "zoning string, building_condition string")
    for c in ("site_name", "complementary_businesses"):
        loc = loc.withColumn(c, F.lit(None).cast("string"))
    for c in ("latitude", "longitude"):
        loc = loc.withColumn(c, F.lit(0).cast("decimal(10,6)"))
    loc = loc.withColumn("competition_within_1km", F.lit(0)).withColumn(
        "last_survey_date", F.lit(None).cast("date"))
    dc = dim_row(spark, avg_household_income_kes=D("160000.00"), market_attractiveness_score=D("95.00"))
    rivals = spark.createDataFrame([], "store_id string, competitor_id string, county string, "
                                       "store_size_sqm int, estimated_monthly_revenue_kes decimal(18,2)")
    r = marts.location_scoring(loc, dc, rivals).first()
    assert (r.site_quality_score, r.recommendation) == (D("46.00"), "Not Recommended")
    assert (r.suggested_store_format, r.estimated_monthly_potential_kes) == ("Supermarket", D("75000.00"))
    assert r.competition_score == D("80.00") and r.infrastructure_ready_flag
    scaled = marts.location_scoring(loc, dc, rivals, score_scale=10).first()
    assert (scaled.site_quality_score, scaled.recommendation) == (D("100.00"), "Recommended")
    assert scaled.quick_win_flag and scaled.long_term_flag


def test_store_monthly_keeps_anonymous_and_skips_unknown_stores(spark):
    pos, stores, _, _ = store_inputs(spark)
    extra = spark.createDataFrame([("TX", AS_OF, "S9", "Ambera", None, "TX-001", 1, D("0"), D("3"), "Cash")],
                                  POS_SCHEMA)
    out = marts.store_monthly(pos.unionByName(extra), stores).collect()
    assert {(r.store_id, r.year, r.month) for r in out} == {
        ("S1", 2025, 12), ("S2", 2025, 12), ("S3", 2025, 11), ("S1", 2023, 1)}
    jan = [r for r in out if r.year == 2023][0]
    assert (jan.monthly_revenue, jan.revenue_per_sqm) == (D("9.00"), 9.0)


def test_marts_on_sample_data_have_unique_keys(spark, small):
    from sitewise import jobs
    t = {name: getattr(jobs, f"clean_{name}")(spark, small).cache()
         for name in ("pos", "crm", "stores", "counties", "economic", "competitor_stores",
                      "competitors", "locations")}
    cv = marts.customer_value(t["pos"], t["crm"], AS_OF).cache()
    dc = marts.dim_county(t["counties"], t["economic"], t["stores"], t["competitor_stores"], cv).cache()
    built = {
        ("customer_value", ("customer_id",)): cv,
        ("dim_county", ("county_id",)): dc,
        ("store_performance", ("store_id",)): marts.store_performance(
            t["pos"], t["stores"], t["competitor_stores"], cv, AS_OF),
        ("location_scoring", ("location_id",)): marts.location_scoring(
            t["locations"], dc, t["competitor_stores"]),
        ("market_gap", ("county_name",)): marts.market_gap(dc, t["pos"]),
        ("competitive_intensity", ("county_name",)): marts.competitive_intensity(
            dc, t["competitor_stores"], t["competitors"]),
        ("store_monthly", ("store_id", "year", "month")): marts.store_monthly(t["pos"], t["stores"]),
    }
    for (name, key), df in built.items():
        assert df.count() == df.select(*key).distinct().count() > 0, name
    sizes = [r[1] for r in cv.groupBy("recency_score").count().collect()]
    assert max(sizes) - min(sizes) <= 1
    # Revenue by county over all lines equals the sale-line total.
    total = t["pos"].agg(F.sum("final_price_kes")).first()[0]
    by_month = marts.store_monthly(t["pos"], t["stores"]).agg(F.sum("monthly_revenue")).first()[0]
    assert by_month == total
    for df in [cv, dc, *t.values()]:
        df.unpersist()


def test_competition_figures_round_once(spark):
    counties = spark.createDataFrame([("One", 1, 300_000), ("Many", 1, 700_000), ("Alone", 2, 0)],
                                     "county_name string, store_count int, population_2023 int")
    rivals = spark.createDataFrame([("one", "C1", 250)] + [("MANY", "C1", 250)] * 26, "county string, competitor_id string, store_size_sqm int")
    chains = spark.createDataFrame([("C1", "Chain")], "competitor_id string, competitor_name string")
    found = {r.county_name: (str(r.stores_per_100k), str(r.competitors_per_100k), str(r.market_share_percentage), str(r.herfindahl_index))
             for r in marts.competitive_intensity(counties, rivals, chains).collect()}
    assert found == {
        "One": ("0.6667", "0.3333", "50.00", "0.5000"),    # 200,000 / 300,000; 0.25 + 0.25 / 1
        "Many": ("3.8571", "3.7143", "3.70", "0.0370"),    # 2,700,000 / 700,000; 0.00136900 + 0.92736900 / 26 = 0.03703727
        "Alone": ("0.0000", "0.0000", "100.00", "1.0000")}
