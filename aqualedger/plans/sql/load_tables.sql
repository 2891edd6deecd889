-- load_tables: reference result in DuckDB SQL over the tables registered as views.
SELECT 'customer_accounts' AS table_name, COUNT(*) AS row_count, 21 AS column_count FROM customer_accounts
UNION ALL
SELECT 'employees' AS table_name, COUNT(*) AS row_count, 7 AS column_count FROM employees
UNION ALL
SELECT 'water_rates' AS table_name, COUNT(*) AS row_count, 10 AS column_count FROM water_rates
UNION ALL
SELECT 'system_settings' AS table_name, COUNT(*) AS row_count, 4 AS column_count FROM system_settings
UNION ALL
SELECT 'billing' AS table_name, COUNT(*) AS row_count, 15 AS column_count FROM billing
UNION ALL
SELECT 'cashier_billing' AS table_name, COUNT(*) AS row_count, 12 AS column_count FROM cashier_billing
UNION ALL
SELECT 'payment_submissions' AS table_name, COUNT(*) AS row_count, 12 AS column_count FROM payment_submissions
UNION ALL
SELECT 'customer_files' AS table_name, COUNT(*) AS row_count, 7 AS column_count FROM customer_files
UNION ALL
SELECT 'customer_credit_transactions' AS table_name, COUNT(*) AS row_count, 12 AS column_count FROM customer_credit_transactions
UNION ALL
SELECT 'audit_logs' AS table_name, COUNT(*) AS row_count, 9 AS column_count FROM audit_logs
UNION ALL
SELECT 'readings' AS table_name, COUNT(*) AS row_count, 8 AS column_count FROM readings
UNION ALL
SELECT 'auth_events' AS table_name, COUNT(*) AS row_count, 8 AS column_count FROM auth_events
