"""Choice of sites against taking one after the other."""

import math
import random
from collections import defaultdict

from sitewise import jobs
from sitewise.operators.spacing import choose_apart
from sitewise.plans.openings import opening_plan


def km_between(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def one_by_one(rows, km):
    """rows: (group, order, wanted, latitude, longitude)"""
    taken = defaultdict(list)
    for group, order, wanted, *at in sorted(rows, key=lambda r: r[1]):
        if len(taken[group]) < wanted and all(km_between(at, b) >= km for _, b in taken[group]):
            taken[group].append((order, at))
    return {(g, order, k + 1) for g, found in taken.items() for k, (order, _) in enumerate(found)}


def test_choice_equals_one_by_one(spark):
    rng = random.Random(4)
    # Made-up places: a crowded town, a sparse county near the pole, and one at the date line.
    rows = [("town", k, 12, -1.28 + rng.gauss(0, .02), 36.8 + rng.gauss(0, .02)) for k in range(400)]
    rows += [("same", 500 + k, 3, 0.5, 34.5) for k in range(60)]
    rows += [("north", 600 + k, 40, 78.2 + rng.gauss(0, .03), 15.6 + rng.gauss(0, .2)) for k in range(150)]
    rows += [("line", 800 + k, 9, 0.1, rng.choice([-1, 1]) * (180 - abs(rng.gauss(0, .02)))) for k in range(60)]
    rows += [("none", 900, 0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, o int, wanted int, latitude double, longitude double")
    got = {(r.g, r.o, r.choice) for r in choose_apart(df, "g", df.o, "wanted").collect()}
    assert got == one_by_one(rows, 1.0)
    assert choose_apart(df.where("wanted = 0"), "g", df.o, "wanted").count() == 0


def test_opening_plan_of_two_counties(spark):
    gap = spark.createDataFrame([("Nairobi", 2), ("Kisumu", 0), ("Embu", 5)], "county_name string, estimated_new_stores_needed int")
    sites = spark.createDataFrame(
        [("A", " nairobi ", 70.0, -1.30, 36.80), ("B", "NAIROBI", 90.0, -1.30, 36.81), ("C", "Nairobi", 90.0, -1.305, 36.81),
         ("D", "Nairobi", None, -1.40, 36.81), ("E", "Nairobi", 99.0, 0.0, 36.81), ("F", "Kisumu", 99.0, -0.1, 34.7),
         ("G", "Embu", None, -0.5, 37.4), ("H", "Embu", None, -0.5, 37.45), ("I", "Embu", 1.0, -0.5, None)],
        "location_id string, county string, overall_location_score double, latitude double, longitude double"
    ).selectExpr("*", "'s' as site_name", "'Express Store' as suggested_store_format", "1.0 as estimated_monthly_potential_kes")
    tiers = spark.createDataFrame([("Nairobi", 1), ("Embu", 3)], "county_name string, tier int")
    plan = opening_plan(gap, sites, tiers).select("location_id", "county_name", "phase", "opening_order", "stores_needed")
    # C is 0.6 km from B; A lies 1.1 km from B.
    assert sorted(map(tuple, plan.collect())) == [("A", "Nairobi", 1, 2, 2), ("B", "Nairobi", 1, 1, 2),
                                                  ("G", "Embu", 3, 1, 5), ("H", "Embu", 3, 2, 5)]


def test_opening_plan_of_the_tables(spark, small):
    plan = jobs.opening_plan(spark, small).collect()
    assert plan and len({r.location_id for r in plan}) == len(plan)
    assert all(1 <= r.opening_order <= r.stores_needed and 1 <= r.phase <= 3 for r in plan)
