-- ledger: reference result in DuckDB SQL over the tables registered as views.
SELECT u.description, u.source_id, u.customer_id, u.date, ca.first_name || ' ' || ca.last_name AS customer_name,
       u.debit, u.credit
FROM (
  SELECT 'Bill Generated' AS description, bill_id AS source_id, customer_id, CAST(created_at AS DATE) AS date,
         amount_due AS debit, CAST(0 AS DECIMAL(18,2)) AS credit FROM billing WHERE created_at IS NOT NULL
  UNION ALL
  SELECT 'Payment Received', id, customer_id, CAST(payment_date AS DATE), CAST(0 AS DECIMAL(18,2)), amount_paid
  FROM cashier_billing WHERE payment_date IS NOT NULL
) u JOIN customer_accounts ca ON u.customer_id = ca.id
