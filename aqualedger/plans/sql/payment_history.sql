-- payment_history: reference result in DuckDB SQL over the tables registered as views.
SELECT u.*, ca.first_name || ' ' || ca.last_name AS customer_name, ca.meter_number
FROM (
  SELECT 'Cashier Payment' AS payment_type, id AS payment_id, customer_id, amount_paid, payment_date, payment_method,
         receipt_number FROM cashier_billing
  UNION ALL
  SELECT 'Online Payment', id, customer_id, amount, created_at, payment_method, 'Online-' || id FROM payment_submissions
) u JOIN customer_accounts ca ON u.customer_id = ca.id
