-- Counties, stores needed and revenue opportunity per recommended action.
-- with: clean_pos, customer_value, dim_county, market_gap
SELECT recommended_action, count(*) AS county_count, CAST(sum(estimated_new_stores_needed) AS BIGINT) AS total_new_stores_needed,
       CAST(sum(revenue_opportunity_kes) AS DECIMAL(28,2)) AS total_revenue_opportunity
FROM market_gap GROUP BY recommended_action
