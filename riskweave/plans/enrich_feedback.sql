-- Survey responses with composite satisfaction and renewal risk.
SELECT *, (product_satisfaction + support_satisfaction) / 2.0 AS composite_satisfaction,
  CASE likelihood_to_renew WHEN 'High' THEN 'Low Risk' WHEN 'Medium' THEN 'Medium Risk' WHEN 'Low' THEN 'High Risk' END
    AS renewal_risk
FROM feedback
