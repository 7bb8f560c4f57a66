"""Physical-plan checks: built-in expressions only, no cartesian products, pruned scans."""

import pytest

from sitewise import jobs
from sitewise.operators.anonymous import cap_anonymous_share

PLANNED = ["clean_pos", "clean_hr", "clean_locations", "customer_value", "dim_county",
           "store_performance", "market_gap", "competitive_intensity", "location_scoring",
           "store_monthly", "county_monthly_sales", "expansion_shortlist", "dashboard_scores",
           "cashier_utilization", "quality_scorecard", "validate_constraints", "check_store_references",
           "key_match_rate", "cap_anonymous_share"]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    df.sparkSession.catalog.clearCache()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_python_udf_or_cartesian_product(spark, small, name):
    plan = plan_text(getattr(jobs, name)(spark, small))
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"


def test_clean_pos_shuffles_lines_twice_at_most(spark, small):
    plan = plan_text(jobs.clean_pos(spark, small))
    # One shuffle by line item, of three columns after map-side combining; whole lines go by transaction.
    assert plan.count("Exchange hashpartitioning(line_item_id") == 1
    assert "partial_min" in plan


def test_capping_anonymous_lines_shuffles_no_line(spark):
    lines = spark.range(100).selectExpr("string(id) as transaction_id", "'ANONYMOUS' as customer_id", "id as line_item_id")
    # Subqueries are drawn behind colons.
    nodes = [line.strip(" +-").split()[0] for line in plan_text(cap_anonymous_share(lines)).splitlines()
             if line.strip() and not line.lstrip().startswith(":")]
    assert "Project" in nodes and "Range" in nodes
    assert not [node for node in nodes if "Join" in node or "Exchange" in node]


def scanned_columns(plan: str) -> list[list[str]]:
    """Column lists of every Parquet scan in a plan string."""
    import re
    return [[c.split("#")[0] for c in m.split(",")]
            for m in re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)]


def test_scans_read_only_needed_columns(spark, small):
    coords = scanned_columns(plan_text(jobs.check_coordinates(spark, small)))
    assert coords == [["latitude", "longitude"]]
    # Built from raw lines, the line-item tie-break reads every column the clean table keeps,
    # but never the dropped brand column.
    monthly = scanned_columns(plan_text(jobs.county_monthly_sales(spark, small)))
    assert monthly and all("brand" not in cols for cols in monthly)
