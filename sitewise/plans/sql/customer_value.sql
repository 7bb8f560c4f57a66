-- Recency, frequency and spend quintiles (ntile), value score, tier and flags per identified customer.
-- with: clean_pos, customer_value
SELECT customer_id, primary_county, customer_segment, preferred_store_format, registration_date,
       total_spend_kes, CAST(avg_cents_value AS DECIMAL(18,2)) AS avg_transaction_value_kes, lifetime_value_kes,
       total_transactions, purchase_frequency_monthly, days_since_last_purchase, customer_tenure_months,
       feedback_score, CAST(mpesa_value AS DECIMAL(5,2)) AS mpesa_ratio, CAST(cash_value AS DECIMAL(5,2)) AS cash_ratio,
       CAST(card_value AS DECIMAL(5,2)) AS card_ratio, recency_score, frequency_score, monetary_score,
       customer_value_score, value_tier, churn_risk_flag, high_value_flag, discount_sensitive_flag,
       premium_customer_flag
FROM customer_value
