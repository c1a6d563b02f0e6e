-- Per feature: mean difference (numeric), total variation distance (categorical) and churn-rate difference.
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
nums AS (
SELECT 'age' AS feature, 'numeric' AS kind, avg(age) FILTER (WHERE source = 'churn_source_a') AS value_a, avg(age) FILTER (WHERE source = 'churn_source_b') AS value_b FROM v
UNION ALL
SELECT 'tenure_months' AS feature, 'numeric' AS kind, avg(tenure_months) FILTER (WHERE source = 'churn_source_a') AS value_a, avg(tenure_months) FILTER (WHERE source = 'churn_source_b') AS value_b FROM v
UNION ALL
SELECT 'monthly_logins' AS feature, 'numeric' AS kind, avg(monthly_logins) FILTER (WHERE source = 'churn_source_a') AS value_a, avg(monthly_logins) FILTER (WHERE source = 'churn_source_b') AS value_b FROM v
UNION ALL
SELECT 'support_calls' AS feature, 'numeric' AS kind, avg(support_calls) FILTER (WHERE source = 'churn_source_a') AS value_a, avg(support_calls) FILTER (WHERE source = 'churn_source_b') AS value_b FROM v
UNION ALL
SELECT 'payment_delay_days' AS feature, 'numeric' AS kind, avg(payment_delay_days) FILTER (WHERE source = 'churn_source_a') AS value_a, avg(payment_delay_days) FILTER (WHERE source = 'churn_source_b') AS value_b FROM v
UNION ALL
SELECT 'monthly_charge' AS feature, 'numeric' AS kind, avg(monthly_charge) FILTER (WHERE source = 'churn_source_a') AS value_a, avg(monthly_charge) FILTER (WHERE source = 'churn_source_b') AS value_b FROM v
UNION ALL
SELECT 'total_spend' AS feature, 'numeric' AS kind, avg(total_spend) FILTER (WHERE source = 'churn_source_a') AS value_a, avg(total_spend) FILTER (WHERE source = 'churn_source_b') AS value_b FROM v
UNION ALL
SELECT 'days_since_contact' AS feature, 'numeric' AS kind, avg(days_since_contact) FILTER (WHERE source = 'churn_source_a') AS value_a, avg(days_since_contact) FILTER (WHERE source = 'churn_source_b') AS value_b FROM v
UNION ALL
SELECT 'churn', 'label', avg(churn) FILTER (WHERE source = 'churn_source_a'), avg(churn) FILTER (WHERE source = 'churn_source_b') FROM v
),
cells AS (
SELECT source, 'gender' AS feature, gender AS value FROM v
UNION ALL
SELECT source, 'subscription_type' AS feature, subscription_type AS value FROM v
UNION ALL
SELECT source, 'contract_length' AS feature, contract_length AS value FROM v
),
cnt AS (
  SELECT feature, value, count(*) FILTER (WHERE source = 'churn_source_a') AS na, count(*) FILTER (WHERE source = 'churn_source_b') AS nb
  FROM cells GROUP BY feature, value
),
sh AS (SELECT *, sum(na) OVER (PARTITION BY feature) AS ta, sum(nb) OVER (PARTITION BY feature) AS tb FROM cnt)
SELECT feature, kind, value_a, value_b, abs(value_a - value_b) AS distance FROM nums
UNION ALL
SELECT feature, 'categorical', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       sum(abs(CASE WHEN ta = 0 THEN NULL ELSE na / ta END - CASE WHEN tb = 0 THEN NULL ELSE nb / tb END)) / 2
FROM sh GROUP BY feature
