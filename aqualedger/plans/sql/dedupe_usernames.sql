-- dedupe_usernames: reference result in DuckDB SQL over the tables registered as views.
SELECT id, CASE WHEN username IS NULL THEN NULL WHEN rn > 1 THEN username || '_' || rn ELSE username END AS username
FROM (SELECT id, username, row_number() OVER (PARTITION BY username ORDER BY id) AS rn FROM customer_accounts)
