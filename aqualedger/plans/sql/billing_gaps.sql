-- billing_gaps: reference result in DuckDB SQL over the tables registered as views.
SELECT customer_id, month, previous_month,
  CAST((year(month) * 12 + month(month)) - (year(previous_month) * 12 + month(previous_month)) - 1 AS INTEGER) AS missing_months
FROM (SELECT customer_id, month, lag(month) OVER (PARTITION BY customer_id ORDER BY month) AS previous_month
      FROM (SELECT DISTINCT customer_id, date_trunc('month', created_at) AS month FROM billing WHERE customer_id IS NOT NULL))
WHERE previous_month IS NOT NULL
  AND (year(month) * 12 + month(month)) - (year(previous_month) * 12 + month(previous_month)) - 1 > 0
