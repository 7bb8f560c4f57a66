"""County scores, map points and constraint counts, worked by hand on made-up counties."""

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pytest

from sitewise import jobs
from sitewise.plans import analysis

MONEY = "decimal(18,2)"


@pytest.fixture(scope="module")
def master(spark):
    return spark.createDataFrame(
        [("1", "Embu", 99, D(100), D(50), 8, 6, D(50), 1, 1), ("2", " meru", 199, D(50), D(80), 5, 5, D(0), 0, 0)],
        f"county_id string, county_name string, population int, avg_household_income {MONEY}, urbanization_rate {MONEY}, "
        f"road_infrastructure_score int, public_transport_score int, internet_penetration {MONEY}, own_stores bigint, total_competitors bigint")


def by_id(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(df.columns[0], *columns).collect()}


def test_return_potential_and_priority(spark, master):
    sales = spark.createDataFrame([("embu", D(500), 10)], f"county string, total_revenue_kes {MONEY}, unique_customers bigint")
    retention = spark.createDataFrame([("embu", 7.0, 25.0)], "county string, avg_ltv_kes double, retention_rate double")
    roi = analysis.roi_potential(master, sales, retention)
    embu = 0.3 + 0.25 * 10 / 11 + 0.25 * 0.5 + 0.2 * 0.5
    meru = 0.3 * 0.5 + 0.25 + 0.2 * 0.8
    assert by_id(roi, "unique_customers", "revenue_per_capita", "market_penetration", "competition_factor",
                 "avg_ltv_kes", "retention_rate", "roi_potential_score") == {
        "1": (10, 5.0, 10.0, 0.5, 7.0, 25.0, pytest.approx(embu)), "2": (0, 0.0, 0.0, 1.0, None, None, pytest.approx(meru))}

    resilience = spark.createDataFrame([("embu", 0.6)], "county string, resilience_score double")
    index = spark.createDataFrame([("EMBU ", 40.0)], "county_name string, infrastructure_composite double")
    priority = analysis.expansion_priority(roi, resilience, index, master)
    assert by_id(priority, "own_stores", "total_competitors", "expansion_priority_score") == {
        "1": (1, 1, pytest.approx(0.4 * embu + 0.35 * 0.6 + 0.25 * 0.4)),
        "2": (0, 0, pytest.approx(0.4 * meru + 0.35 * 0.5 + 0.25 * 0.5))}


def test_dashboard_scores_of_one_month(spark, master):
    economic = spark.createDataFrame([("Embu", "2025-12", D(4)), ("Embu", "2025-11", D(9)), ("Meru", "2025-11", D(9))],
                                     "county string, year_month string, inflation_rate decimal(5,2)")
    pos = spark.createDataFrame(
        [(" EMBU", dt.date(2025, 12, 31), "c", "t", "s", D(30)), ("embu", dt.date(2025, 12, 1), "c", "u", "s", D(12)), ("embu", dt.date(2025, 11, 30), "d", "v", "s", D(7))],
        f"store_county string, transaction_date date, customer_id string, transaction_id string, store_id string, final_price_kes {MONEY}")
    customers = spark.createDataFrame([("meru", 3)], "county string, total_customers bigint")
    scores = analysis.dashboard_scores(master, economic, pos, customers)
    embu, meru = 0.4 + 0.35 * 99 / 199 + 0.25 / 2, 0.4 * 0.5 + 0.35 + 0.25
    assert by_id(scores, "inflation_rate", "total_revenue_kes", "unique_customers", "total_customers", "competition_ratio") == {
        "1": (D(4), D(42), 1, None, 0.5), "2": (None, None, None, 3, 0.0)}
    assert by_id(scores, "infrastructure_composite", "roi_potential_score", "expansion_priority_score", "market_gap_score") == {
        "1": pytest.approx((20.0, embu, 0.4 * embu + 0.175 + 0.25 * 0.2, 0.3 * 99 / 199 + 0.1 + 0.125 + 0.125)),
        "2": pytest.approx((3.5, meru, 0.4 * meru + 0.175 + 0.25 * 0.035, 0.3 + 0.16 + 0.25 + 0.25))}


def test_map_shows_stores_and_the_best_counties(spark):
    stores = spark.createDataFrame([("S1", "One", "EMBU"), ("S2", "Two", "Nowhere"), ("S3", "Three", "Unplaced")], "store_id string, store_name string, county string")
    counties = spark.createDataFrame([("1", "Embu", D(1), D(2)), ("2", "Meru", D(3), D(4)), ("3", "Unplaced", None, D(1))],
                                     "county_id string, county_name string, latitude decimal(10,6), longitude decimal(10,6)")
    scores = spark.createDataFrame([("1", "Embu", 0.5), ("2", "Meru", 0.5), ("3", "Unplaced", 0.9)], "county_id string, county_name string, expansion_priority_score double")
    points = analysis.store_map_points(stores, counties, scores, targets=2).collect()
    assert sorted(map(tuple, points)) == [("store", "S1", "One", D(1), D(2)), ("target", "1", "Embu", D(1), D(2))]


def test_shortlist_agrees_with_its_parts(spark, small):
    found = jobs.expansion_shortlist(spark, small).toPandas().set_index("county_id")
    parts = jobs.expansion_priority(spark, small).toPandas().set_index("county_id")
    assert found.expansion_priority_score.to_dict() == pytest.approx(parts.expansion_priority_score.to_dict())
    score = lambda roi, resilience: (0.4 * roi * parts.roi_potential_score + 0.35 * (resilience * parts.resilience_score).fillna(0.5)
                                     + 0.25 * parts.infrastructure_composite.fillna(50) / 100)
    tops = {}
    for name, factors in (("base", (1, 1)), ("inflation", (1, 0.9)), ("income", (0.85, 1))):
        order = parts.assign(score=score(*factors)).sort_values(["score", "county_name"], ascending=[False, True]).index[:10]
        tops[name] = {county: k + 1 for k, county in enumerate(order)}
        assert found[f"{name}_rank"].dropna().to_dict() == tops[name]
    assert set(found.index[found.stable]) == set.intersection(*map(set, tops.values()))
    upper, middle = np.percentile(parts.expansion_priority_score, [75, 50])
    assert found.tier.to_dict() == {c: 1 if s >= upper else 2 if s >= middle else 3 for c, s in parts.expansion_priority_score.items()}
