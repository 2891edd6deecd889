-- payment_feed: reference result in DuckDB SQL over the tables registered as views.
SELECT u.type, u.transaction_id, u.date, ca.first_name || ' ' || ca.last_name AS customer_name, u.amount, u.status
FROM (
  SELECT 'Cashier Payment' AS type, id AS transaction_id, customer_id, payment_date AS date, amount_paid AS amount, status
  FROM cashier_billing WHERE payment_date IS NOT NULL
  UNION ALL
  SELECT 'Customer Payment', id, customer_id, created_at, amount, status FROM payment_submissions WHERE created_at IS NOT NULL
) u JOIN customer_accounts ca ON u.customer_id = ca.id
