-- Every account on the first day of every month and of the next one.
WITH months AS (
  SELECT CAST(DATE '2025-01-01' + to_months(CAST(i AS INTEGER)) AS DATE) AS month,
         CAST(DATE '2025-01-01' + to_months(CAST(i + 1 AS INTEGER)) AS DATE) AS next_month
  FROM range(24) AS r(i)
), held AS (
  SELECT month, account_manager, coalesce(monthly_recurring_revenue, 0) AS revenue,
         coalesce(contract_start_date <= month, true) AND coalesce(contract_end_date > month, true) AS opening,
         coalesce(contract_start_date <= next_month, true) AND coalesce(contract_end_date > next_month, true) AS closing
  FROM accounts CROSS JOIN months
)
SELECT month, account_manager,
       count(*) FILTER (opening) AS opening_accounts, count(*) FILTER (closing AND NOT opening) AS started_accounts,
       count(*) FILTER (opening AND NOT closing) AS ended_accounts, count(*) FILTER (closing) AS closing_accounts,
       coalesce(sum(revenue) FILTER (opening), 0) AS opening_revenue,
       coalesce(sum(revenue) FILTER (closing AND NOT opening), 0) AS started_revenue,
       coalesce(sum(revenue) FILTER (opening AND NOT closing), 0) AS ended_revenue,
       coalesce(sum(revenue) FILTER (closing), 0) AS closing_revenue
FROM held GROUP BY ALL
