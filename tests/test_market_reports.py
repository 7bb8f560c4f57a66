"""Market and staffing reports on small hand-worked tables."""

import datetime as dt
from decimal import Decimal

import pytest

from sitewise.plans import analysis, operations
from tests.conftest import rows


def day(text):
    return dt.datetime.fromisoformat(text)


def test_projection_grows_last_years_months(spark):
    monthly = spark.createDataFrame(
        [("a", 2023, 3, Decimal(100)), ("a", 2024, 3, Decimal(200)), ("a", 2025, 3, Decimal(300)), ("b", 2025, 12, Decimal(50))],
        "county string, year int, month int, total_revenue_kes decimal(18,2)")
    out = {(r.county, r.year, r.month): r for r in analysis.demand_projection(monthly).collect()}
    assert len(out) == 24 and {k[1] for k in out} == {2026}
    march = out["a", 2026, 3]
    assert (march.growth, march.projected_revenue_kes) == (1.5, 450.0)
    assert march.backtest_error == pytest.approx(abs(2 * 200 - 300) / 300)
    assert out["a", 2026, 4].projected_revenue_kes == 0
    new = out["b", 2026, 12]  # no earlier year: growth 1, and nothing was projected
    assert (new.growth, new.projected_revenue_kes, new.backtest_error) == (1.0, 50.0, 1.0)


def test_cohorts_list_months_without_buyers(spark):
    lines = spark.createDataFrame([
        ("c1", day("2024-01-05"), Decimal(10)), ("c1", day("2024-01-20"), Decimal(5)), ("c1", day("2024-03-01"), Decimal(7)),
        ("c2", day("2024-01-31"), Decimal(1)), ("c3", day("2024-03-31"), Decimal(2)),
    ], "customer_id string, transaction_date timestamp, final_price_kes decimal(18,2)")
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert sorted(map(tuple, analysis.purchase_cohorts(lines).collect())) == [
        (january, 0, 2, 2, Decimal(16), 100.0), (january, 1, 2, 0, Decimal(0), 0.0), (january, 2, 2, 1, Decimal(7), 50.0),
        (march, 0, 1, 1, Decimal(2), 100.0)]


def test_scenario_ranks_count_scenarios_near_the_top(spark):
    priority = spark.createDataFrame(
        [("1", "A", 1.0, 0.0, 0.0), ("2", "B", 0.0, 1.0, 0.0), ("3", "C", 0.0, None, None)],
        "county_id string, county_name string, roi_potential_score double, resilience_score double, infrastructure_composite double")
    out = analysis.scenario_ranks(priority, [(1, 1, 1), (0.5, 1, 1)], k=1)
    # C keeps 0.35 * 0.5 + 0.25 * 0.5 = 0.3 in every scenario; A falls from 0.4 to 0.2.
    assert {r.county_name: tuple(r)[2:] for r in out.collect()} == {
        "A": (1, 1, 3, 2.0, 1, False), "B": (2, 1, 2, 1.5, 1, False), "C": (3, 2, 3, 2.5, 0, False)}


def test_productivity_keeps_months_with_only_sales_or_only_shifts(spark):
    pos = spark.createDataFrame([
        ("S1", day("2024-01-05"), "T1", Decimal(30)), ("S1", day("2024-01-06"), "T1", Decimal(10)), (None, day("2024-01-06"), "T2", Decimal(5)),
    ], "store_id string, transaction_date timestamp, transaction_id string, final_price_kes decimal(18,2)")
    shifts = spark.createDataFrame([
        ("1", "E1", "S1", "2024-01-01", "8"), ("2", "E1", "S1", "2024-01-02", "x"), ("3", "E2", "S1", "2024-02-01", "-4"),
        ("4-DUP", "E3", "S1", "2024-01-01", "8"), ("5", None, "S1", "2024-01-01", "8"), ("6", "E1", "S1", "2024-13-45", "8"),
    ], "shift_id string, employee_id string, store_id string, shift_date string, hours_worked string")
    out = {tuple(r)[:3]: tuple(r)[3:] for r in operations.labour_productivity(pos, shifts).collect()}
    assert out == {("S1", 2024, 1): (8.0, 1, 1, Decimal(40), 5.0, 0.125),
                   ("S1", 2024, 2): (-4.0, 1, 0, Decimal(0), None, None),
                   (None, 2024, 1): (0.0, 0, 1, Decimal(5), None, None)}


def test_staff_roster_ignores_shifts(spark):
    hr = spark.createDataFrame([
        ("E2", "Guard", "S1", "Off", None), ("E1", "Guard", "S1", "", dt.date(2030, 1, 1)), ("E3", "", "S1", "Day", None),
        ("E4", "Guard", " ", "Day", None), ("E5", "Guard", "S1", "Day", dt.date(2020, 1, 1)),
    ], "employee_id string, job_title string, store_id string, shift string, termdate date")
    found = operations.staff_roster(hr)
    assert sorted(map(tuple, found.collect())) == [("S1", "", ["E3"], 1), ("S1", "Guard", ["E1", "E2"], 2)]
    assert rows(operations.staff_roster(hr, job="Guard"), "headcount") == [(2,)]


def test_shift_coverage_and_use_of_the_cashier_pool(spark):
    hr = spark.createDataFrame([
        ("E1", "S1", "Morning"), ("E2", "S1", "Late"), ("E3", "S2", "Day"), ("E4", "S2", "Off"), ("E5", "S2", ""),
    ], "employee_id string, store_id string, shift string").selectExpr("*", "'Cashier' job_title", "date(null) termdate")
    roster = operations.active_roster(hr)
    assert dict(map(tuple, operations.shift_coverage(roster).collect())) == {
        "Day": 2, "Night": 1, "STORES_ANY": 2, "STORES_DAY": 2, "STORES_NIGHT": 1}
    pos = spark.createDataFrame([("E1", "T1"), ("E1", "T1"), ("E1", "T2"), ("E3", "T3"), ("E9", "T4"), (None, "T5")],
                                "staff_id string, transaction_id string").selectExpr("*", "1.0 final_price_kes")
    assert tuple(operations.cashier_utilization(pos, roster).first()) == (3, 2, 1.5, "E1", 2, "E3", 1)


def test_tiers_split_at_interpolated_percentiles(spark):
    priority = spark.createDataFrame([(str(k), f"C{k}", float(k)) for k in (1, 2, 3, 4, 5)] + [("6", "B4", 4.0)],
                                     "county_id string, county_name string, expansion_priority_score double")
    # Sorted scores 1 2 3 4 4 5: the median is 3.5 and the 75th percentile 4.
    out = {r.county_name: (r.tier, r.tier_rank) for r in analysis.expansion_tiers(priority).collect()}
    assert out == {"C5": (1, 1), "B4": (1, 2), "C4": (1, 3), "C3": (3, 1), "C2": (3, 2), "C1": (3, 3)}


def test_stable_markets_and_haircuts(spark):
    ranks = spark.createDataFrame([("base", 2, "1", "A"), ("inflation", 1, "1", "A"), ("income", 3, "1", "A"), ("base", 1, "2", "B")],
                                  "scenario string, rank int, county_id string, county_name string")
    assert list(map(tuple, analysis.stable_markets(ranks).collect())) == [("1", "A", 2)]
    scores = spark.createDataFrame([("1", "B", 0.5), ("2", "A", 0.5), ("3", "C", 0.1)],
                                   "county_id string, county_name string, expansion_priority_score double")
    out = {(r.scenario, r.county_name): (r.score, r.rank) for r in analysis.scenario_haircuts(scores, k=2).collect()}
    assert out == {("base", "A"): (0.5, 1), ("base", "B"): (0.5, 2), ("inflation", "A"): (0.45, 1), ("inflation", "B"): (0.45, 2),
                   ("income", "A"): (0.425, 1), ("income", "B"): (0.425, 2)}


def test_trend_recovers_a_parabola(spark):
    points = [(float(x), 1e6 * (2 + 3 * x + x * x)) for x in (0, 10, 20, 99)]
    index = spark.createDataFrame(points, "infrastructure_composite double, total_revenue_kes double")
    out = analysis.revenue_trend(index).collect()
    assert [r.point for r in out] == list(range(100))
    assert all(r.fitted_revenue_millions == pytest.approx(2 + 3 * r.x_value + r.x_value ** 2) for r in out)
    assert analysis.revenue_trend(index.limit(2)).count() == 0
