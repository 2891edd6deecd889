-- credit_history: reference result in DuckDB SQL over the tables registered as views.
SELECT t.customer_id, t.id AS movement_id, CAST(t.rank AS INTEGER) AS rank, ca.credit_balance, ca.credit_limit, t.transaction_type,
  t.amount, t.previous_balance, t.new_balance, t.created_at, e.first_name || ' ' || e.last_name AS actor_name
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, id DESC) AS rank
      FROM customer_credit_transactions) t
LEFT JOIN customer_accounts ca ON t.customer_id = ca.id LEFT JOIN employees e ON t.created_by = e.id
WHERE t.rank <= 20
