-- transaction_register: reference result in DuckDB SQL over the tables registered as views.
SELECT t.id AS transaction_id, t.created_at AS date, ca.last_name || ', ' || ca.first_name AS customer_name,
       t.transaction_type AS type, t.amount, CAST(NULL AS VARCHAR) AS status
FROM customer_credit_transactions t JOIN customer_accounts ca ON t.customer_id = ca.id
WHERE t.created_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
