-- Mean and population standard deviation (1 when 0) of each median-filled numeric feature.
WITH u AS (
SELECT customer_id, age, gender, tenure_months, monthly_logins, support_calls, payment_delay_days, subscription_type, contract_length, monthly_charge, total_spend, days_since_contact, churn, 'churn_source_a' AS source FROM churn_source_a
UNION ALL
SELECT customer_id, age, gender, tenure_months, monthly_logins, support_calls, payment_delay_days, subscription_type, contract_length, monthly_charge, total_spend, CAST(NULL AS VARCHAR) AS days_since_contact, churn, 'churn_source_b' AS source FROM churn_source_b
),
t AS (
  SELECT source, customer_id, CASE WHEN NOT (age IS NULL OR age IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(age AS DOUBLE)) THEN TRY_CAST(age AS DOUBLE) END AS age, CASE WHEN NOT (gender IS NULL OR gender IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) THEN gender END AS gender, CASE WHEN NOT (tenure_months IS NULL OR tenure_months IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(tenure_months, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tenure_months AS DOUBLE)) THEN TRY_CAST(tenure_months AS DOUBLE) END AS tenure_months, CASE WHEN NOT (monthly_logins IS NULL OR monthly_logins IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(monthly_logins, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(monthly_logins AS DOUBLE)) THEN TRY_CAST(monthly_logins AS DOUBLE) END AS monthly_logins, CASE WHEN NOT (support_calls IS NULL OR support_calls IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(support_calls, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(support_calls AS DOUBLE)) THEN TRY_CAST(support_calls AS DOUBLE) END AS support_calls, CASE WHEN NOT (payment_delay_days IS NULL OR payment_delay_days IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(payment_delay_days, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(payment_delay_days AS DOUBLE)) THEN TRY_CAST(payment_delay_days AS DOUBLE) END AS payment_delay_days, CASE WHEN NOT (subscription_type IS NULL OR subscription_type IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) THEN subscription_type END AS subscription_type, CASE WHEN NOT (contract_length IS NULL OR contract_length IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) THEN contract_length END AS contract_length, CASE WHEN NOT (monthly_charge IS NULL OR monthly_charge IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(monthly_charge, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(monthly_charge AS DOUBLE)) THEN TRY_CAST(monthly_charge AS DOUBLE) END AS monthly_charge, CASE WHEN NOT (total_spend IS NULL OR total_spend IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(total_spend, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(total_spend AS DOUBLE)) THEN TRY_CAST(total_spend AS DOUBLE) END AS total_spend, CASE WHEN NOT (days_since_contact IS NULL OR days_since_contact IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(days_since_contact, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(days_since_contact AS DOUBLE)) THEN TRY_CAST(days_since_contact AS DOUBLE) END AS days_since_contact, CASE WHEN churn IN ('0', '0.0') THEN 0 WHEN churn IN ('1', '1.0') THEN 1 END AS churn,
  CASE WHEN (NOT (age IS NULL OR age IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (age IS NULL OR age IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(age AS DOUBLE)) THEN TRY_CAST(age AS DOUBLE) END) IS NULL) THEN 'age' WHEN (NOT (tenure_months IS NULL OR tenure_months IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (tenure_months IS NULL OR tenure_months IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(tenure_months, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tenure_months AS DOUBLE)) THEN TRY_CAST(tenure_months AS DOUBLE) END) IS NULL) THEN 'tenure_months' WHEN (NOT (monthly_logins IS NULL OR monthly_logins IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (monthly_logins IS NULL OR monthly_logins IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(monthly_logins, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(monthly_logins AS DOUBLE)) THEN TRY_CAST(monthly_logins AS DOUBLE) END) IS NULL) THEN 'monthly_logins' WHEN (NOT (support_calls IS NULL OR support_calls IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (support_calls IS NULL OR support_calls IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(support_calls, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(support_calls AS DOUBLE)) THEN TRY_CAST(support_calls AS DOUBLE) END) IS NULL) THEN 'support_calls' WHEN (NOT (payment_delay_days IS NULL OR payment_delay_days IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (payment_delay_days IS NULL OR payment_delay_days IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(payment_delay_days, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(payment_delay_days AS DOUBLE)) THEN TRY_CAST(payment_delay_days AS DOUBLE) END) IS NULL) THEN 'payment_delay_days' WHEN (NOT (monthly_charge IS NULL OR monthly_charge IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (monthly_charge IS NULL OR monthly_charge IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(monthly_charge, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(monthly_charge AS DOUBLE)) THEN TRY_CAST(monthly_charge AS DOUBLE) END) IS NULL) THEN 'monthly_charge' WHEN (NOT (total_spend IS NULL OR total_spend IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (total_spend IS NULL OR total_spend IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(total_spend, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(total_spend AS DOUBLE)) THEN TRY_CAST(total_spend AS DOUBLE) END) IS NULL) THEN 'total_spend' WHEN (NOT (days_since_contact IS NULL OR days_since_contact IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN NOT (days_since_contact IS NULL OR days_since_contact IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND regexp_full_match(days_since_contact, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(days_since_contact AS DOUBLE)) THEN TRY_CAST(days_since_contact AS DOUBLE) END) IS NULL) THEN 'days_since_contact' WHEN (NOT (churn IS NULL OR churn IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AND (CASE WHEN churn IN ('0', '0.0') THEN 0 WHEN churn IN ('1', '1.0') THEN 1 END) IS NULL) THEN 'churn' END AS invalid_column,
  churn AS raw_churn
  FROM u
),
v AS (SELECT * EXCLUDE (invalid_column, raw_churn) FROM t WHERE invalid_column IS NULL),
l AS (SELECT * FROM v WHERE churn IS NOT NULL),
m AS (
SELECT 'age' AS column_name, count(age) AS n_present, quantile_cont(age, 0.5) AS median FROM l
UNION ALL
SELECT 'tenure_months' AS column_name, count(tenure_months) AS n_present, quantile_cont(tenure_months, 0.5) AS median FROM l
UNION ALL
SELECT 'monthly_logins' AS column_name, count(monthly_logins) AS n_present, quantile_cont(monthly_logins, 0.5) AS median FROM l
UNION ALL
SELECT 'support_calls' AS column_name, count(support_calls) AS n_present, quantile_cont(support_calls, 0.5) AS median FROM l
UNION ALL
SELECT 'payment_delay_days' AS column_name, count(payment_delay_days) AS n_present, quantile_cont(payment_delay_days, 0.5) AS median FROM l
UNION ALL
SELECT 'monthly_charge' AS column_name, count(monthly_charge) AS n_present, quantile_cont(monthly_charge, 0.5) AS median FROM l
UNION ALL
SELECT 'total_spend' AS column_name, count(total_spend) AS n_present, quantile_cont(total_spend, 0.5) AS median FROM l
UNION ALL
SELECT 'days_since_contact' AS column_name, count(days_since_contact) AS n_present, quantile_cont(days_since_contact, 0.5) AS median FROM l
),
s AS (
SELECT 'age' AS column_name, avg(coalesce(age, (SELECT median FROM m WHERE column_name = 'age'))) AS mean, stddev_pop(coalesce(age, (SELECT median FROM m WHERE column_name = 'age'))) AS sd, (SELECT count(*) FROM m WHERE column_name = 'age') AS kept FROM l
UNION ALL
SELECT 'tenure_months' AS column_name, avg(coalesce(tenure_months, (SELECT median FROM m WHERE column_name = 'tenure_months'))) AS mean, stddev_pop(coalesce(tenure_months, (SELECT median FROM m WHERE column_name = 'tenure_months'))) AS sd, (SELECT count(*) FROM m WHERE column_name = 'tenure_months') AS kept FROM l
UNION ALL
SELECT 'monthly_logins' AS column_name, avg(coalesce(monthly_logins, (SELECT median FROM m WHERE column_name = 'monthly_logins'))) AS mean, stddev_pop(coalesce(monthly_logins, (SELECT median FROM m WHERE column_name = 'monthly_logins'))) AS sd, (SELECT count(*) FROM m WHERE column_name = 'monthly_logins') AS kept FROM l
UNION ALL
SELECT 'support_calls' AS column_name, avg(coalesce(support_calls, (SELECT median FROM m WHERE column_name = 'support_calls'))) AS mean, stddev_pop(coalesce(support_calls, (SELECT median FROM m WHERE column_name = 'support_calls'))) AS sd, (SELECT count(*) FROM m WHERE column_name = 'support_calls') AS kept FROM l
UNION ALL
SELECT 'payment_delay_days' AS column_name, avg(coalesce(payment_delay_days, (SELECT median FROM m WHERE column_name = 'payment_delay_days'))) AS mean, stddev_pop(coalesce(payment_delay_days, (SELECT median FROM m WHERE column_name = 'payment_delay_days'))) AS sd, (SELECT count(*) FROM m WHERE column_name = 'payment_delay_days') AS kept FROM l
UNION ALL
SELECT 'monthly_charge' AS column_name, avg(coalesce(monthly_charge, (SELECT median FROM m WHERE column_name = 'monthly_charge'))) AS mean, stddev_pop(coalesce(monthly_charge, (SELECT median FROM m WHERE column_name = 'monthly_charge'))) AS sd, (SELECT count(*) FROM m WHERE column_name = 'monthly_charge') AS kept FROM l
UNION ALL
SELECT 'total_spend' AS column_name, avg(coalesce(total_spend, (SELECT median FROM m WHERE column_name = 'total_spend'))) AS mean, stddev_pop(coalesce(total_spend, (SELECT median FROM m WHERE column_name = 'total_spend'))) AS sd, (SELECT count(*) FROM m WHERE column_name = 'total_spend') AS kept FROM l
UNION ALL
SELECT 'days_since_contact' AS column_name, avg(coalesce(days_since_contact, (SELECT median FROM m WHERE column_name = 'days_since_contact'))) AS mean, stddev_pop(coalesce(days_since_contact, (SELECT median FROM m WHERE column_name = 'days_since_contact'))) AS sd, (SELECT count(*) FROM m WHERE column_name = 'days_since_contact') AS kept FROM l
)
SELECT column_name, mean, CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS scale FROM s WHERE kept > 0 AND column_name IN (SELECT column_name FROM m WHERE n_present > 0)
