-- Typed customer view.
SELECT customer_id, company_name AS customer_name, industry, company_size, contract_start_date, contract_end_date,
  CAST(monthly_recurring_revenue AS DECIMAL(10,2)) AS mrr, account_manager
FROM accounts
