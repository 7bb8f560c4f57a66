-- County count, mean intensity and mean share per recommended strategy.
-- with: clean_pos, customer_value, dim_county, competitive_intensity
SELECT recommended_strategy, count(*) AS county_count, avg(CAST(competitive_intensity_score AS DOUBLE)) AS avg_intensity,
       avg(CAST(market_share_percentage AS DOUBLE)) AS avg_market_share
FROM competitive_intensity GROUP BY recommended_strategy
