-- credit_ledger_breaks: reference result in DuckDB SQL over the tables registered as views.
SELECT id, customer_id, CAST(COALESCE(prev, 0) AS DECIMAL(18,2)) AS expected_previous,
  previous_balance = COALESCE(prev, 0) AS chain_ok,
  COALESCE(CASE WHEN transaction_type IN ('credit', 'adjustment') THEN new_balance = previous_balance + amount
       WHEN transaction_type = 'debit' THEN new_balance = previous_balance - amount ELSE false END, false) AS arith_ok
FROM (SELECT *, lag(new_balance) OVER (PARTITION BY customer_id ORDER BY created_at, id) AS prev FROM customer_credit_transactions)
