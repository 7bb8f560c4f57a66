-- County count and mean own share per market concentration band.
-- with: clean_pos, customer_value, dim_county, competitive_intensity
SELECT CASE WHEN herfindahl_index > 0.6 THEN 'Highly Concentrated' WHEN herfindahl_index > 0.4 THEN 'Moderately Concentrated'
            WHEN herfindahl_index > 0.2 THEN 'Somewhat Concentrated' ELSE 'Fragmented' END AS concentration_level,
       count(*) AS county_count, avg(CAST(market_share_percentage AS DOUBLE)) AS avg_market_share
FROM competitive_intensity GROUP BY 1
