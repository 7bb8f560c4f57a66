-- Mean saturation, counties and overserved counties per competitive intensity level.
-- with: clean_pos, customer_value, dim_county, market_gap
SELECT competitive_intensity, avg(CAST(market_saturation AS DOUBLE)) AS avg_saturation, count(*) AS county_count,
       count(*) FILTER (WHERE overserved_flag) AS overserved_counties
FROM market_gap GROUP BY competitive_intensity
