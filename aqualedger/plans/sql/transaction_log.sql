-- transaction_log: reference result in DuckDB SQL over the tables registered as views.
SELECT u.transaction_type, u.transaction_id, u.customer_id, u.amount_paid, strftime(u.ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(u.ts) % 1000000 <> 0 THEN '.' || rtrim(lpad(CAST(epoch_us(u.ts) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END AS payment_text,
       u.payment_method, u.receipt_number, ca.first_name || ' ' || ca.last_name AS customer_name, ca.meter_number, u.status
FROM (
  SELECT 'Cashier Payment' AS transaction_type, id AS transaction_id, customer_id, amount_paid, payment_date AS ts,
         payment_method, receipt_number, status FROM cashier_billing WHERE payment_date IS NOT NULL
  UNION ALL
  SELECT 'Online Payment', id, customer_id, amount, created_at, payment_method, 'Online-' || id, status
  FROM payment_submissions WHERE created_at IS NOT NULL
) u LEFT JOIN customer_accounts ca ON u.customer_id = ca.id
