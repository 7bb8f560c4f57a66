-- Counties with more than ten churn-risk customers, with their mean value score.
-- with: clean_pos, customer_value
SELECT primary_county, count(*) AS total_customers, count(*) FILTER (WHERE churn_risk_flag) AS at_risk_customers,
       avg(CAST(customer_value_score AS DOUBLE)) AS avg_value_score
FROM customer_value GROUP BY primary_county HAVING count(*) FILTER (WHERE churn_risk_flag) > 10
