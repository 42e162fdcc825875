-- Accounts per account-risk tier (exact lower-case labels only).
SELECT 'High Risk' AS risk_level, count(*) FILTER (WHERE risk_score = 'high') AS customers FROM accounts
UNION ALL SELECT 'Medium Risk', count(*) FILTER (WHERE risk_score = 'medium') FROM accounts
UNION ALL SELECT 'Low Risk', count(*) FILTER (WHERE risk_score = 'low') FROM accounts
