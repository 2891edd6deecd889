-- duplicate_keys: reference result in DuckDB SQL over the tables registered as views.
SELECT 'customer_accounts' AS table_name, 'username' AS key_column, CAST(username AS VARCHAR) AS key_value, COUNT(*) AS holders FROM customer_accounts WHERE username IS NOT NULL GROUP BY username HAVING COUNT(*) > 1
UNION ALL
SELECT 'customer_accounts' AS table_name, 'email' AS key_column, CAST(email AS VARCHAR) AS key_value, COUNT(*) AS holders FROM customer_accounts WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION ALL
SELECT 'customer_accounts' AS table_name, 'meter_number' AS key_column, CAST(meter_number AS VARCHAR) AS key_value, COUNT(*) AS holders FROM customer_accounts WHERE meter_number IS NOT NULL GROUP BY meter_number HAVING COUNT(*) > 1
UNION ALL
SELECT 'customer_accounts' AS table_name, 'phone_number' AS key_column, CAST(phone_number AS VARCHAR) AS key_value, COUNT(*) AS holders FROM customer_accounts WHERE phone_number IS NOT NULL GROUP BY phone_number HAVING COUNT(*) > 1
UNION ALL
SELECT 'employees' AS table_name, 'username' AS key_column, CAST(username AS VARCHAR) AS key_value, COUNT(*) AS holders FROM employees WHERE username IS NOT NULL GROUP BY username HAVING COUNT(*) > 1
UNION ALL
SELECT 'employees' AS table_name, 'email' AS key_column, CAST(email AS VARCHAR) AS key_value, COUNT(*) AS holders FROM employees WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
