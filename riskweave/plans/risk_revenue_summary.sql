-- Account count and mean monthly revenue per resolution-risk tier.
SELECT risk_level, count(*) AS customers, avg(CAST(mrr AS DOUBLE)) AS avg_mrr
FROM @resolution_risk_export GROUP BY risk_level
