-- rows_for_role: reference result in DuckDB SQL over the tables registered as views.
SELECT r.role, t.id AS transaction_id
FROM customer_credit_transactions t JOIN customer_accounts ca ON t.customer_id = ca.id
CROSS JOIN (VALUES ('admin'), ('cashier')) r(role)
WHERE t.created_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
