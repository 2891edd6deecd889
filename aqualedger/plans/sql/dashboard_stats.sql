-- dashboard_stats: reference result in DuckDB SQL over the tables registered as views.
SELECT (SELECT COUNT(*) FROM employees) AS employees,
       (SELECT CAST(COALESCE(SUM(amount_due), 0) AS DECIMAL(18,2)) FROM billing
         WHERE status = 'Paid' AND CAST(updated_at AS DATE) = DATE '2025-01-15') AS revenue,
       (SELECT COUNT(*) FROM billing WHERE status = 'Pending') AS pending
