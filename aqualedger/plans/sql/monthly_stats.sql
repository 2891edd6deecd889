-- monthly_stats: reference result in DuckDB SQL over the tables registered as views.
SELECT date_trunc('month', created_at) AS month, COUNT(DISTINCT customer_id) AS active_customers,
       CAST(SUM(amount_due) AS DECIMAL(18,2)) AS total_billed,
       CAST(COALESCE(SUM(CASE WHEN status = 'Paid' THEN amount_due END), 0) AS DECIMAL(18,2)) AS total_collected,
       COUNT(*) FILTER (WHERE status IS NULL OR status = 'Unpaid') AS unpaid_bills,
       CAST(SUM(amount_due) AS DOUBLE) / COUNT(amount_due) AS average_bill
FROM billing GROUP BY 1
