-- Both exports stacked by column name, as text, tagged with their source.
SELECT customer_id, age, gender, tenure_months, monthly_logins, support_calls, payment_delay_days, subscription_type, contract_length, monthly_charge, total_spend, days_since_contact, churn, 'churn_source_a' AS source FROM churn_source_a
UNION ALL
SELECT customer_id, age, gender, tenure_months, monthly_logins, support_calls, payment_delay_days, subscription_type, contract_length, monthly_charge, total_spend, CAST(NULL AS VARCHAR) AS days_since_contact, churn, 'churn_source_b' AS source FROM churn_source_b
