-- Per county, sites and quick wins, where any quick win exists.
-- with: clean_pos, customer_value, dim_county, location_scoring
SELECT county, count(*) AS total_locations, count(*) FILTER (WHERE quick_win_flag) AS quick_wins
FROM location_scoring GROUP BY county HAVING count(*) FILTER (WHERE quick_win_flag) > 0
