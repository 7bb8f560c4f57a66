-- The eight richest counties with income x population / 1e6.
-- with: counties, own, master
SELECT CAST(row_number() OVER (ORDER BY avg_household_income DESC NULLS LAST, county_name) AS INTEGER) AS rank,
       county_id, county_name, avg_household_income, population,
       avg_household_income::DOUBLE * population::DOUBLE / 1e6 AS market_size
FROM master QUALIFY rank <= 8
