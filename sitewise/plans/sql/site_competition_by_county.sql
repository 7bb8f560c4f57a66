-- Mean competition score, sites and recommended sites per county.
-- with: clean_pos, customer_value, dim_county, location_scoring
SELECT county, avg(CAST(competition_score AS DOUBLE)) AS avg_competition_score, count(*) AS locations,
       count(*) FILTER (WHERE recommendation = 'Recommended') AS recommended_locations
FROM location_scoring GROUP BY county
