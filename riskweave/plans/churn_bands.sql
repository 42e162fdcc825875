-- Bands of the stand-in churn probability for accounts still under contract.
WITH p AS (
  SELECT customer_id,
    (TRY_CAST(regexp_extract(customer_id, '^CUST_(\d+)$', 1) AS BIGINT) % 101) / 100.0 AS churn_probability
  FROM accounts
  WHERE contract_end_date IS NULL OR contract_end_date > DATE '2026-01-01'
)
SELECT customer_id, CAST(churn_probability AS DOUBLE) AS churn_probability,
  CASE WHEN churn_probability > 0 AND churn_probability <= 0.3 THEN 'Low'
       WHEN churn_probability > 0.3 AND churn_probability <= 0.7 THEN 'Medium'
       WHEN churn_probability > 0.7 AND churn_probability <= 1 THEN 'High' END AS risk_band
FROM p
