-- backfill_usernames: reference result in DuckDB SQL over the tables registered as views.
SELECT id, COALESCE(username, split_part(email, '@', 1)) AS username FROM customer_accounts
