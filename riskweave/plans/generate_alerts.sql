-- One alert per fired rule per account from the risk signals.
WITH s AS (SELECT *, coalesce(customer_name, customer_id) AS nm FROM @risk_signals),
fired AS (
  SELECT 'HIGH_CHURN_RISK' AS type, 'HIGH' AS priority, customer_id, customer_name, contract_value,
    churn_probability, CAST(NULL AS BIGINT) AS recent_incidents, CAST(NULL AS DOUBLE) AS recent_satisfaction,
    CAST(NULL AS DOUBLE) AS usage_trend,
    nm || ': the model gives a ' || format('{:,.1f}', round(round(churn_probability * 100, 9) * 10) / 10) || '%'
      || ' chance of leaving' AS message
  FROM s WHERE churn_probability >= 0.7
  UNION ALL
  SELECT 'HIGH_VALUE_AT_RISK', 'CRITICAL', customer_id, customer_name, contract_value, churn_probability, NULL, NULL,
    NULL, nm || ': a contract of $' || format('{:,.0f}', round(round(contract_value, 9))) || ' a year may be lost'
  FROM s WHERE contract_value >= 50000 AND churn_probability >= 0.3
  UNION ALL
  SELECT 'CRITICAL_INCIDENTS', 'HIGH', customer_id, customer_name, NULL, NULL, recent_incidents, NULL, NULL,
    nm || ': ' || CAST(recent_incidents AS VARCHAR) || ' incident cases opened within 30 days'
  FROM s WHERE recent_incidents >= 5
  UNION ALL
  SELECT 'LOW_SATISFACTION', 'MEDIUM', customer_id, customer_name, NULL, NULL, NULL, recent_satisfaction, NULL,
    nm || ': recent tickets were rated '
      || format('{:,.1f}', round(round(recent_satisfaction, 9) * 10) / 10) || ' out of 5'
  FROM s WHERE recent_satisfaction IS NOT NULL AND recent_satisfaction <= 3.0
  UNION ALL
  SELECT 'USAGE_DECLINE', 'MEDIUM', customer_id, customer_name, NULL, NULL, NULL, NULL, usage_trend,
    nm || ': daily users fell by ' || format('{:,.1f}', round(round(-usage_trend * 100, 9) * 10) / 10) || '%'
  FROM s WHERE usage_trend <= -0.3
)
SELECT *, TIMESTAMP '2026-01-01 00:00:00' AS logged_at FROM fired
