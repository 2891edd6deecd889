-- cashier_daily_summary: reference result in DuckDB SQL over the tables registered as views.
SELECT d.date, d.cashier_id, e.first_name || ' ' || e.last_name AS cashier_name, d.payments, d.collected, d.penalties
FROM (SELECT CAST(payment_date AS DATE) AS date, created_by AS cashier_id, COUNT(*) AS payments,
             CAST(SUM(amount_paid) AS DECIMAL(18,2)) AS collected, CAST(COALESCE(SUM(penalty_paid), 0) AS DECIMAL(18,2)) AS penalties
      FROM cashier_billing WHERE payment_date IS NOT NULL GROUP BY 1, 2) d
LEFT JOIN employees e ON d.cashier_id = e.id
