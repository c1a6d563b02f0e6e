-- Per export and column: lines, missing, unparseable and distinct counts, range and mean.
WITH cells AS (
SELECT 'churn_source_a' AS source, 'customer_id' AS column_name, CAST(customer_id AS DOUBLE) AS v, customer_id IS NULL AS m, false AS b, CAST(customer_id AS VARCHAR) AS tx FROM churn_source_a
UNION ALL
SELECT 'churn_source_a' AS source, 'age' AS column_name, CASE WHEN NOT (age IS NULL OR age IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(age AS DOUBLE)) THEN TRY_CAST(age AS DOUBLE) END AS v, (age IS NULL OR age IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, (NOT (age IS NULL OR age IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (age IS NULL OR age IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(age AS DOUBLE)) THEN TRY_CAST(age AS DOUBLE) END) IS NULL) AS b, CAST(NULL AS VARCHAR) AS tx FROM churn_source_a
UNION ALL
SELECT 'churn_source_a' AS source, 'gender' AS column_name, CAST(NULL AS DOUBLE) AS v, (gender IS NULL OR gender IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, false AS b, CASE WHEN NOT (gender IS NULL OR gender IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) THEN gender END AS tx FROM churn_source_a
UNION ALL
SELECT 'churn_source_a' AS source, 'tenure_months' AS column_name, CASE WHEN NOT (tenure_months IS NULL OR tenure_months IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(tenure_months, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tenure_months AS DOUBLE)) THEN TRY_CAST(tenure_months AS DOUBLE) END AS v, (tenure_months IS NULL OR tenure_months IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, (NOT (tenure_months IS NULL OR tenure_months IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (tenure_months IS NULL OR tenure_months IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(tenure_months, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tenure_months AS DOUBLE)) THEN TRY_CAST(tenure_months AS DOUBLE) END) IS NULL) AS b, CAST(NULL AS VARCHAR) AS tx FROM churn_source_a
UNION ALL
SELECT 'churn_source_a' AS source, 'monthly_logins' AS column_name, CASE WHEN NOT (monthly_logins IS NULL OR monthly_logins IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(monthly_logins, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(monthly_logins AS DOUBLE)) THEN TRY_CAST(monthly_logins AS DOUBLE) END AS v, (monthly_logins IS NULL OR monthly_logins IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, (NOT (monthly_logins IS NULL OR monthly_logins IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (monthly_logins IS NULL OR monthly_logins IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(monthly_logins, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(monthly_logins AS DOUBLE)) THEN TRY_CAST(monthly_logins AS DOUBLE) END) IS NULL) AS b, CAST(NULL AS VARCHAR) AS tx FROM churn_source_a
UNION ALL
SELECT 'churn_source_a' AS source, 'support_calls' AS column_name, CASE WHEN NOT (support_calls IS NULL OR support_calls IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(support_calls, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(support_calls AS DOUBLE)) THEN TRY_CAST(support_calls AS DOUBLE) END AS v, (support_calls IS NULL OR support_calls IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, (NOT (support_calls IS NULL OR support_calls IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (support_calls IS NULL OR support_calls IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(support_calls, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(support_calls AS DOUBLE)) THEN TRY_CAST(support_calls AS DOUBLE) END) IS NULL) AS b, CAST(NULL AS VARCHAR) AS tx FROM churn_source_a
UNION ALL
SELECT 'churn_source_a' AS source, 'payment_delay_days' AS column_name, CASE WHEN NOT (payment_delay_days IS NULL OR payment_delay_days IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(payment_delay_days, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(payment_delay_days AS DOUBLE)) THEN TRY_CAST(payment_delay_days AS DOUBLE) END AS v, (payment_delay_days IS NULL OR payment_delay_days IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, (NOT (payment_delay_days IS NULL OR payment_delay_days IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (payment_delay_days IS NULL OR payment_delay_days IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(payment_delay_days, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(payment_delay_days AS DOUBLE)) THEN TRY_CAST(payment_delay_days AS DOUBLE) END) IS NULL) AS b, CAST(NULL AS VARCHAR) AS tx FROM churn_source_a
UNION ALL
SELECT 'churn_source_a' AS source, 'subscription_type' AS column_name, CAST(NULL AS DOUBLE) AS v, (subscription_type IS NULL OR subscription_type IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, false AS b, CASE WHEN NOT (subscription_type IS NULL OR subscription_type IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) THEN subscription_type END AS tx FROM churn_source_a
UNION ALL
SELECT 'churn_source_a' AS source, 'contract_length' AS column_name, CAST(NULL AS DOUBLE) AS v, (contract_length IS NULL OR contract_length IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, false AS b, CASE WHEN NOT (contract_length IS NULL OR contract_length IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) THEN contract_length END AS tx FROM churn_source_a
UNION ALL
SELECT 'churn_source_a' AS source, 'monthly_charge' AS column_name, CASE WHEN NOT (monthly_charge IS NULL OR monthly_charge IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(monthly_charge, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(monthly_charge AS DOUBLE)) THEN TRY_CAST(monthly_charge AS DOUBLE) END AS v, (monthly_charge IS NULL OR monthly_charge IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, (NOT (monthly_charge IS NULL OR monthly_charge IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (monthly_charge IS NULL OR monthly_charge IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(monthly_charge, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(monthly_charge AS DOUBLE)) THEN TRY_CAST(monthly_charge AS DOUBLE) END) IS NULL) AS b, CAST(NULL AS VARCHAR) AS tx FROM churn_source_a
UNION ALL
SELECT 'churn_source_a' AS source, 'total_spend' AS column_name, CASE WHEN NOT (total_spend IS NULL OR total_spend IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(total_spend, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(total_spend AS DOUBLE)) THEN TRY_CAST(total_spend AS DOUBLE) END AS v, (total_spend IS NULL OR total_spend IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, (NOT (total_spend IS NULL OR total_spend IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (total_spend IS NULL OR total_spend IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(total_spend, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(total_spend AS DOUBLE)) THEN TRY_CAST(total_spend AS DOUBLE) END) IS NULL) AS b, CAST(NULL AS VARCHAR) AS tx FROM churn_source_a
UNION ALL
SELECT 'churn_source_a' AS source, 'days_since_contact' AS column_name, CASE WHEN NOT (days_since_contact IS NULL OR days_since_contact IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(days_since_contact, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(days_since_contact AS DOUBLE)) THEN TRY_CAST(days_since_contact AS DOUBLE) END AS v, (days_since_contact IS NULL OR days_since_contact IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, (NOT (days_since_contact IS NULL OR days_since_contact IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (days_since_contact IS NULL OR days_since_contact IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(days_since_contact, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(days_since_contact AS DOUBLE)) THEN TRY_CAST(days_since_contact AS DOUBLE) END) IS NULL) AS b, CAST(NULL AS VARCHAR) AS tx FROM churn_source_a
UNION ALL
SELECT 'churn_source_a' AS source, 'churn' AS column_name, CAST(CASE WHEN churn IN ('0', '0.0') THEN 0 WHEN churn IN ('1', '1.0') THEN 1 END AS DOUBLE) AS v, (churn IS NULL OR churn IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, (NOT (churn IS NULL OR churn IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN churn IN ('0', '0.0') THEN 0 WHEN churn IN ('1', '1.0') THEN 1 END) IS NULL) AS b, CAST(NULL AS VARCHAR) AS tx FROM churn_source_a
UNION ALL
SELECT 'churn_source_b' AS source, 'customer_id' AS column_name, CAST(customer_id AS DOUBLE) AS v, customer_id IS NULL AS m, false AS b, CAST(customer_id AS VARCHAR) AS tx FROM churn_source_b
UNION ALL
SELECT 'churn_source_b' AS source, 'age' AS column_name, CASE WHEN NOT (age IS NULL OR age IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(age AS DOUBLE)) THEN TRY_CAST(age AS DOUBLE) END AS v, (age IS NULL OR age IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, (NOT (age IS NULL OR age IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (age IS NULL OR age IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(age AS DOUBLE)) THEN TRY_CAST(age AS DOUBLE) END) IS NULL) AS b, CAST(NULL AS VARCHAR) AS tx FROM churn_source_b
UNION ALL
SELECT 'churn_source_b' AS source, 'gender' AS column_name, CAST(NULL AS DOUBLE) AS v, (gender IS NULL OR gender IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, false AS b, CASE WHEN NOT (gender IS NULL OR gender IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) THEN gender END AS tx FROM churn_source_b
UNION ALL
SELECT 'churn_source_b' AS source, 'tenure_months' AS column_name, CASE WHEN NOT (tenure_months IS NULL OR tenure_months IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(tenure_months, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tenure_months AS DOUBLE)) THEN TRY_CAST(tenure_months AS DOUBLE) END AS v, (tenure_months IS NULL OR tenure_months IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, (NOT (tenure_months IS NULL OR tenure_months IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (tenure_months IS NULL OR tenure_months IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(tenure_months, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tenure_months AS DOUBLE)) THEN TRY_CAST(tenure_months AS DOUBLE) END) IS NULL) AS b, CAST(NULL AS VARCHAR) AS tx FROM churn_source_b
UNION ALL
SELECT 'churn_source_b' AS source, 'monthly_logins' AS column_name, CASE WHEN NOT (monthly_logins IS NULL OR monthly_logins IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(monthly_logins, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(monthly_logins AS DOUBLE)) THEN TRY_CAST(monthly_logins AS DOUBLE) END AS v, (monthly_logins IS NULL OR monthly_logins IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, (NOT (monthly_logins IS NULL OR monthly_logins IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (monthly_logins IS NULL OR monthly_logins IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(monthly_logins, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(monthly_logins AS DOUBLE)) THEN TRY_CAST(monthly_logins AS DOUBLE) END) IS NULL) AS b, CAST(NULL AS VARCHAR) AS tx FROM churn_source_b
UNION ALL
SELECT 'churn_source_b' AS source, 'support_calls' AS column_name, CASE WHEN NOT (support_calls IS NULL OR support_calls IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(support_calls, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(support_calls AS DOUBLE)) THEN TRY_CAST(support_calls AS DOUBLE) END AS v, (support_calls IS NULL OR support_calls IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, (NOT (support_calls IS NULL OR support_calls IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (support_calls IS NULL OR support_calls IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(support_calls, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(support_calls AS DOUBLE)) THEN TRY_CAST(support_calls AS DOUBLE) END) IS NULL) AS b, CAST(NULL AS VARCHAR) AS tx FROM churn_source_b
UNION ALL
SELECT 'churn_source_b' AS source, 'payment_delay_days' AS column_name, CASE WHEN NOT (payment_delay_days IS NULL OR payment_delay_days IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(payment_delay_days, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(payment_delay_days AS DOUBLE)) THEN TRY_CAST(payment_delay_days AS DOUBLE) END AS v, (payment_delay_days IS NULL OR payment_delay_days IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, (NOT (payment_delay_days IS NULL OR payment_delay_days IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (payment_delay_days IS NULL OR payment_delay_days IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(payment_delay_days, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(payment_delay_days AS DOUBLE)) THEN TRY_CAST(payment_delay_days AS DOUBLE) END) IS NULL) AS b, CAST(NULL AS VARCHAR) AS tx FROM churn_source_b
UNION ALL
SELECT 'churn_source_b' AS source, 'subscription_type' AS column_name, CAST(NULL AS DOUBLE) AS v, (subscription_type IS NULL OR subscription_type IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, false AS b, CASE WHEN NOT (subscription_type IS NULL OR subscription_type IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) THEN subscription_type END AS tx FROM churn_source_b
UNION ALL
SELECT 'churn_source_b' AS source, 'contract_length' AS column_name, CAST(NULL AS DOUBLE) AS v, (contract_length IS NULL OR contract_length IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, false AS b, CASE WHEN NOT (contract_length IS NULL OR contract_length IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) THEN contract_length END AS tx FROM churn_source_b
UNION ALL
SELECT 'churn_source_b' AS source, 'monthly_charge' AS column_name, CASE WHEN NOT (monthly_charge IS NULL OR monthly_charge IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(monthly_charge, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(monthly_charge AS DOUBLE)) THEN TRY_CAST(monthly_charge AS DOUBLE) END AS v, (monthly_charge IS NULL OR monthly_charge IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, (NOT (monthly_charge IS NULL OR monthly_charge IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (monthly_charge IS NULL OR monthly_charge IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(monthly_charge, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(monthly_charge AS DOUBLE)) THEN TRY_CAST(monthly_charge AS DOUBLE) END) IS NULL) AS b, CAST(NULL AS VARCHAR) AS tx FROM churn_source_b
UNION ALL
SELECT 'churn_source_b' AS source, 'total_spend' AS column_name, CASE WHEN NOT (total_spend IS NULL OR total_spend IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(total_spend, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(total_spend AS DOUBLE)) THEN TRY_CAST(total_spend AS DOUBLE) END AS v, (total_spend IS NULL OR total_spend IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, (NOT (total_spend IS NULL OR total_spend IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (total_spend IS NULL OR total_spend IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(total_spend, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(total_spend AS DOUBLE)) THEN TRY_CAST(total_spend AS DOUBLE) END) IS NULL) AS b, CAST(NULL AS VARCHAR) AS tx FROM churn_source_b
UNION ALL
SELECT 'churn_source_b' AS source, 'churn' AS column_name, CAST(CASE WHEN churn IN ('0', '0.0') THEN 0 WHEN churn IN ('1', '1.0') THEN 1 END AS DOUBLE) AS v, (churn IS NULL OR churn IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS m, (NOT (churn IS NULL OR churn IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN churn IN ('0', '0.0') THEN 0 WHEN churn IN ('1', '1.0') THEN 1 END) IS NULL) AS b, CAST(NULL AS VARCHAR) AS tx FROM churn_source_b
)
SELECT source, column_name, count(*) AS n, count(*) FILTER (WHERE m) AS n_missing, count(*) FILTER (WHERE b) AS n_invalid,
       count(DISTINCT CASE WHEN tx IS NULL THEN v END) + count(DISTINCT tx) AS n_distinct, min(v) AS min, max(v) AS max, avg(v) AS mean
FROM cells GROUP BY source, column_name
