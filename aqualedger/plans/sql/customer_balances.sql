-- customer_balances: reference result in DuckDB SQL over the tables registered as views.
SELECT ca.id AS customer_id, ca.first_name || ' ' || ca.last_name AS customer_name, ca.meter_number,
       CAST(COALESCE(b.t, 0) AS DECIMAL(18,2)) AS total_billed, CAST(COALESCE(p.t, 0) AS DECIMAL(18,2)) AS total_paid,
       CAST(COALESCE(b.t, 0) - COALESCE(p.t, 0) AS DECIMAL(18,2)) AS outstanding_balance
FROM customer_accounts ca
LEFT JOIN (SELECT customer_id, SUM(amount_due) AS t FROM billing GROUP BY 1) b ON b.customer_id = ca.id
LEFT JOIN (SELECT customer_id, SUM(amount_paid) AS t FROM cashier_billing GROUP BY 1) p ON p.customer_id = ca.id
