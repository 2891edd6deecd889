-- collection_by_zone: reference result in DuckDB SQL over the tables registered as views.
SELECT month, zone, bills, billed, collected,
  CASE WHEN billed > 0 THEN CAST(collected AS DOUBLE) / CAST(billed AS DOUBLE) END AS collection_rate
FROM (
  SELECT date_trunc('month', b.created_at) AS month,
    COALESCE(NULLIF(trim(ca.barangay), ''), NULLIF(trim(ca.city), ''), 'Unspecified') AS zone,
    COUNT(*) AS bills, CAST(COALESCE(SUM(b.amount_due), 0) AS DECIMAL(18,2)) AS billed,
    CAST(COALESCE(SUM(CASE WHEN b.status = 'Paid' THEN b.amount_due END), 0) AS DECIMAL(18,2)) AS collected
  FROM billing b LEFT JOIN customer_accounts ca ON b.customer_id = ca.id
  GROUP BY 1, 2
)
