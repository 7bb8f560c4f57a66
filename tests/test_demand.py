"""Shopping flows, closures, indicator correlations and store profit, worked by hand on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest

from sitewise import jobs
from sitewise.plans import demand

LINES = "store_id string, customer_id string, final_price_kes decimal(18,2)"


def test_customers_move_to_the_stores_they_already_use(spark):
    rows = [("A", "c1", 60), ("B", "c1", 30), ("C", "c1", 10), ("A", "c2", 40), ("A", "ANONYMOUS", 100), ("A", None, 5),
            ("C", "c3", 0), ("B", "c3", 8)]
    pos = spark.createDataFrame([(s, c, Decimal(v)) for s, c, v in rows], LINES)
    got = {(r.closing_store_id, r.receiving_store_id): (r.customers, pytest.approx(r.moved_revenue_kes)) for r in demand.closure_impact(pos).collect()}
    assert got == {("A", "B"): (1, 45.0), ("A", "C"): (1, 15.0), ("A", None): (1, 145.0),
                   ("B", "A"): (1, 30 * 6 / 7), ("B", "C"): (1, 30 / 7), ("B", None): (1, 8.0),
                   ("C", "A"): (1, 10 * 6 / 9), ("C", "B"): (2, 10 * 3 / 9), ("C", None): (0, 0.0)}
    assert demand.closure_impact(pos.limit(0)).count() == 0


def test_missing_indicators_are_not_zero(spark):
    names = [*demand.INDICATORS, "new_business_registrations"]
    month = lambda county, k, **known: {"county": county, "year_month": f"2024-0{k}"} | dict.fromkeys(names) | known
    rows = [month("Embu", 1, gdp_growth_rate="1", inflation_rate="2"), month(" EMBU", 2, gdp_growth_rate="2", inflation_rate=" 4 "),
            month("Embu", 3, gdp_growth_rate="3", inflation_rate="6"), month("Embu", 3, gdp_growth_rate="3.00", inflation_rate="6"),
            month("Embu", 4, gdp_growth_rate="n/a", inflation_rate="9"), month("Embu", 5, gdp_growth_rate="99999", inflation_rate="1")]
    economic = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} string" for c in rows[0]))
    pos = spark.createDataFrame([("embu", dt.date(2024, k, 5), Decimal(10 - k)) for k in (1, 2, 3)],
                                "store_county string, transaction_date date, final_price_kes decimal(18,2)")
    got = {(r.series_a, r.series_b): (r.observations, r.correlation) for r in demand.indicator_correlations(economic, pos).collect()}
    assert len(got) == 66 and all(a < b for a, b in got)
    assert got["gdp_growth_rate", "inflation_rate"] == (3, pytest.approx(1.0))
    assert got["gdp_growth_rate", "revenue_kes"] == (3, pytest.approx(-1.0))
    assert got["avg_fuel_price_kes", "inflation_rate"] == (0, None)
    assert len(demand.indicator_correlations(economic.limit(0), pos).collect()) == 66


def test_store_profit_of_the_tables(spark, small):
    rows = jobs.store_profit(spark, small).collect()
    assert rows and len({(r.store_id, r.year, r.month) for r in rows}) == len(rows)
    assert all(r.profit_kes == r.revenue_kes - r.goods_kes - r.payroll_kes - r.rent_kes for r in rows)
