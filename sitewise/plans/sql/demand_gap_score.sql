-- Unmet-demand score per county from population, urbanization and sparse competition.
-- with: counties, own, master
WITH s AS (
  SELECT county_id, county_name, population, urbanization_rate, own_stores, total_competitors,
         0.3 * population::DOUBLE / (SELECT max(population) FROM master)::DOUBLE
         + 0.2 * urbanization_rate::DOUBLE / 100.0 + 0.25 / (own_stores + 1) + 0.25 / (total_competitors + 1) AS market_gap_score
  FROM master)
SELECT *, CAST(row_number() OVER (ORDER BY market_gap_score DESC NULLS LAST, county_name) AS INTEGER) AS rank FROM s
