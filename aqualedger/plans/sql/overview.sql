-- overview: reference result in DuckDB SQL over the tables registered as views.
SELECT (SELECT COUNT(*) FROM billing WHERE created_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00') AS total_bills,
       (SELECT CAST(COALESCE(SUM(amount_due), 0) AS DECIMAL(18,2)) FROM billing
         WHERE created_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00') AS total_revenue,
       CAST(0 AS BIGINT) AS pending_approvals,
       (SELECT COUNT(*) FROM customer_accounts WHERE status = 'Active') AS active_customers
