-- The ten underserved counties with the greatest opportunity score.
-- with: clean_pos, customer_value, dim_county, market_gap
SELECT CAST(row_number() OVER (ORDER BY opportunity_score DESC NULLS LAST, county_name) AS INTEGER) AS rank,
       county_name, opportunity_score, recommended_action, estimated_new_stores_needed, revenue_opportunity_kes
FROM market_gap WHERE underserved_flag QUALIFY rank <= 10
