-- monthly_revenue: reference result in DuckDB SQL over the tables registered as views.
SELECT month, revenue, billed, collected,
       CASE WHEN billed > 0 THEN CAST(collected AS DOUBLE) * 100.0 / CAST(billed AS DOUBLE) ELSE 0.0 END AS collection_rate
FROM (
  SELECT date_trunc('month', created_at) AS month,
         CAST(SUM(amount_due) AS DECIMAL(18,2)) AS revenue, CAST(SUM(amount_due) AS DECIMAL(18,2)) AS billed,
         CAST(COALESCE(SUM(CASE WHEN status = 'Paid' THEN amount_due END), 0) AS DECIMAL(18,2)) AS collected
  FROM billing GROUP BY 1
) m
