-- An alert starts an episode if the run before lacks it.
WITH runs AS (
  SELECT logged_at, row_number() OVER (ORDER BY logged_at) AS run FROM (SELECT DISTINCT logged_at FROM alert_log)
), held AS (
  SELECT DISTINCT customer_id, type, run, logged_at FROM alert_log JOIN runs USING (logged_at)
), numbered AS (
  SELECT h.*, sum(CASE WHEN p.run IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY h.customer_id, h.type ORDER BY h.run) AS episode
  FROM held h LEFT JOIN held p ON p.customer_id = h.customer_id AND p.type = h.type AND p.run = h.run - 1
), episodes AS (
  SELECT customer_id, type, episode, min(logged_at) AS started_at, max(logged_at) AS last_seen_at, count(*) AS runs, max(run) AS last_run
  FROM numbered GROUP BY ALL
)
SELECT customer_id, type, episode, started_at, last_seen_at, runs, r.logged_at AS cleared_at
FROM episodes LEFT JOIN runs r ON r.run = last_run + 1
