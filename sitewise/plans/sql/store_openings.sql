-- Store opening dates and first-sale estimates.
-- with: clean_pos, customer_value, sp
SELECT store_id, store_name, county, opening_date, CAST(opening_date + INTERVAL 2 DAY AS DATE) AS first_transaction_estimate,
       total_revenue_kes, revenue_per_sqm
FROM sp WHERE opening_date IS NOT NULL
