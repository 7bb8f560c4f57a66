"""Where to open: the sites for the new stores that each county needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sitewise.functions.parse import county_key
from sitewise.operators.spacing import choose_apart


def opening_plan(market_gap: DataFrame, location_scoring: DataFrame, shortlist: DataFrame,
                 km: float = 1.0) -> DataFrame:
    """The best sites of each county that needs stores, at least ``km`` apart, in the order to open them.

    As many sites as the county needs new stores, by overall score (a missing one
    last), then id.  ``phase`` is the county's expansion tier.  A coordinate of 0
    stands for an unknown position, so such a site is never chosen.
    """
    counties = (market_gap.where("estimated_new_stores_needed > 0")
                .select("county_name", F.col("estimated_new_stores_needed").alias("stores_needed"),
                        county_key("county_name").alias("_county"))
                .join(shortlist.select(county_key("county_name").alias("_county"), F.col("tier").cast("int").alias("phase")),
                      "_county", "left"))
    sites = (location_scoring.where("latitude != 0 and longitude != 0")
             .select("location_id", "site_name", "suggested_store_format", "overall_location_score",
                     "estimated_monthly_potential_kes", "latitude", "longitude", county_key("county").alias("_county"))
             .join(counties, "_county"))
    score = F.col("overall_location_score")
    best_first = F.struct(score.isNull().alias("unrated"), (-score).alias("score"), F.col("location_id").alias("id"))
    return choose_apart(sites, "_county", best_first, "stores_needed", km=km).select(
        "location_id", "county_name", "phase", F.col("choice").alias("opening_order"), "stores_needed", "site_name",
        "suggested_store_format", "overall_location_score", "estimated_monthly_potential_kes")
