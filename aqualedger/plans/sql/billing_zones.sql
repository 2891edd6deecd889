-- billing_zones: reference result in DuckDB SQL over the tables registered as views.
SELECT DISTINCT COALESCE(NULLIF(trim(ca.barangay), ''), NULLIF(trim(ca.city), ''), 'Unspecified') AS zone
FROM billing b LEFT JOIN customer_accounts ca ON b.customer_id = ca.id
WHERE month(b.created_at) = 12 AND year(b.created_at) = 2024
