-- Training lines per label under the holdout quota rule.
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
lc AS (SELECT *, CAST(row_number() OVER (PARTITION BY source, customer_id) AS INTEGER) AS copy FROM l),
h_holdout AS (
  SELECT *, md5(concat_ws(':', '42', 'holdout', source, CAST(customer_id AS VARCHAR), CAST(copy AS VARCHAR))) AS h FROM lc
),
c_holdout AS (SELECT churn, count(*) AS n_c FROM lc GROUP BY churn),
t_holdout AS (SELECT sum(n_c) AS n, sum(n_c) - CAST(ceil(round(sum(n_c) * CAST(0.2 AS DOUBLE), 9)) AS BIGINT) AS n_keep FROM c_holdout),
f_holdout AS (
  SELECT c.churn, c.n_c, (t.n_keep * c.n_c) // t.n AS k_floor, (t.n_keep * c.n_c) % t.n AS rem, t.n_keep FROM c_holdout AS c, t_holdout AS t
),
q_holdout AS (
  SELECT churn, n_c, k_floor + CASE WHEN row_number() OVER (ORDER BY rem DESC, churn ASC) <= n_keep - sum(k_floor) OVER () THEN 1 ELSE 0 END AS n_kept
  FROM f_holdout
),
r_holdout AS (
  SELECT h_holdout.*, row_number() OVER (PARTITION BY h_holdout.churn ORDER BY h, source, customer_id, copy) - 1 AS rk,
         q_holdout.n_c - q_holdout.n_kept AS n_held
  FROM h_holdout JOIN q_holdout ON h_holdout.churn = q_holdout.churn
),
s_holdout AS (SELECT * EXCLUDE (h, rk, n_held), CASE WHEN rk < n_held THEN 'test' ELSE 'train' END AS split FROM r_holdout)
SELECT churn AS label, count(*) AS n FROM s_holdout WHERE split = 'train' GROUP BY churn
