-- senior_flags: reference result in DuckDB SQL over the tables registered as views.
SELECT id, CAST((2025 - year(birthdate) - CASE WHEN 115 < month(birthdate) * 100 + day(birthdate) THEN 1 ELSE 0 END) AS INTEGER) AS age, COALESCE((2025 - year(birthdate) - CASE WHEN 115 < month(birthdate) * 100 + day(birthdate) THEN 1 ELSE 0 END) >= 60, false) AS senior,
  senior_citizen IS NULL OR senior_citizen <> COALESCE((2025 - year(birthdate) - CASE WHEN 115 < month(birthdate) * 100 + day(birthdate) THEN 1 ELSE 0 END) >= 60, false) AS stale
FROM customer_accounts
