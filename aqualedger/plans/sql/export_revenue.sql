-- export_revenue: reference result in DuckDB SQL over the tables registered as views.
SELECT month, revenue, collected, billed,
       CASE WHEN billed <> 0 THEN CAST(collected AS DOUBLE) / CAST(billed AS DOUBLE) END AS collection_rate
FROM (
  SELECT date_trunc('month', CAST(due_date AS TIMESTAMP)) AS month,
         CAST(SUM(amount_due) AS DECIMAL(18,2)) AS revenue, CAST(SUM(amount_due) AS DECIMAL(18,2)) AS billed,
         CAST(COALESCE(SUM(CASE WHEN status = 'Paid' THEN amount_due END), 0) AS DECIMAL(18,2)) AS collected
  FROM billing
  WHERE CAST(due_date AS TIMESTAMP) BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
  GROUP BY 1
) m
