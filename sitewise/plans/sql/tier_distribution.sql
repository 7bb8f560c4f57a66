-- Customers per county and value tier, with the tier order.
-- with: clean_pos, customer_value
SELECT primary_county, value_tier,
       CAST(CASE value_tier WHEN 'Platinum' THEN 1 WHEN 'Gold' THEN 2 WHEN 'Silver' THEN 3 ELSE 4 END AS INTEGER) AS tier_order,
       count(*) AS customer_count
FROM customer_value GROUP BY primary_county, value_tier
