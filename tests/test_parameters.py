"""Parameters of jobs that callers may set, on hand-worked rows."""

import datetime as dt

from sitewise.plans import analysis, operations


def test_roster_of_one_job_and_of_all(spark):
    hr = spark.createDataFrame([
        ("E1", "Cashier", "S1", "Day", None), ("E2", "Guard", "S1", "Day", None), ("E3", None, "S1", "Day", None),
        ("E4", "Guard", "S1", "Day", dt.date(2020, 1, 1)), ("E5", "Guard", "S1", "Off", None), ("E6", "Guard", "", "Day", None),
    ], "employee_id string, job_title string, store_id string, shift string, termdate date")
    as_of = dt.date(2025, 1, 1)
    ids = lambda job: [r.cashier_ids for r in operations.active_roster(hr, as_of, job).collect()]
    assert ids("Cashier") == [["E1"]]
    assert ids(None) == [["E1", "E2", "E3"]]


def test_own_scenarios_change_the_ranking(spark):
    priority = spark.createDataFrame([("1", "Resilient", 10.0, 90.0, 50.0), ("2", "Profitable", 90.0, 10.0, 50.0)],
        "county_id string, county_name string, roi_potential_score double, resilience_score double, infrastructure_composite double")
    own = [("no return", 1.0, 0.0), ("no resilience", 0.0, 1.0)]
    first = analysis.scenario_rankings(priority, k=1, scenarios=own).collect()
    assert {r.scenario: r.county_name for r in first} == {"no return": "Resilient", "no resilience": "Profitable"}
