-- actor_daily_activity: reference result in DuckDB SQL over the tables registered as views.
SELECT d.date, d.user_id,
  CASE WHEN EXISTS (SELECT 1 FROM customer_accounts ca WHERE ca.id = d.user_id) THEN 'customer'
       WHEN EXISTS (SELECT 1 FROM employees e WHERE e.id = d.user_id) THEN 'employee' ELSE 'unknown' END AS kind,
  d.events, d.actions, d.first_ts, d.last_ts
FROM (SELECT CAST(timestamp AS DATE) AS date, user_id, COUNT(*) AS events, COUNT(DISTINCT action) AS actions,
             MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts FROM audit_logs GROUP BY 1, 2) d
