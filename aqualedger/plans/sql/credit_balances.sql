-- credit_balances: reference result in DuckDB SQL over the tables registered as views.
SELECT id, COALESCE(first_name, '') || ' ' || COALESCE(last_name, '') AS customer_name, meter_number, phone_number, credit_balance, credit_limit
FROM customer_accounts WHERE credit_balance IS NOT NULL AND credit_balance >= 0
