-- customer_statement: reference result in DuckDB SQL over the tables registered as views.
SELECT u.*, ca.first_name || ' ' || ca.last_name AS customer_name, ca.meter_number
FROM (
  SELECT 'Bill' AS transaction_type, bill_id AS reference_id, customer_id, CAST(created_at AS DATE) AS transaction_date,
         amount_due AS amount, status, 'Debit' AS type FROM billing
  UNION ALL
  SELECT 'Payment', id, customer_id, CAST(payment_date AS DATE), amount_paid, status, 'Credit' FROM cashier_billing
) u LEFT JOIN customer_accounts ca ON u.customer_id = ca.id
