-- Counties with positive revenue opportunity, as a share of market potential.
-- with: clean_pos, customer_value, dim_county, market_gap
SELECT county_name, current_revenue_kes, estimated_market_potential_kes, revenue_opportunity_kes,
       100.0 * CAST(revenue_opportunity_kes AS DOUBLE) / NULLIF(CAST(estimated_market_potential_kes AS DOUBLE), 0.0) AS opportunity_percentage
FROM market_gap WHERE revenue_opportunity_kes > 0
