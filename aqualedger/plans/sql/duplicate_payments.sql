-- duplicate_payments: reference result in DuckDB SQL over the tables registered as views.
SELECT bill_id, COUNT(*) AS payments, CAST(SUM(amount_paid) AS DECIMAL(18,2)) AS total_paid,
  arg_min(id, (created_at, id)) AS first_payment_id, arg_max(id, (created_at, id)) AS last_payment_id
FROM cashier_billing GROUP BY bill_id HAVING COUNT(*) >= 2
