-- arrears_by_customer: reference result in DuckDB SQL over the tables registered as views.
WITH s AS (SELECT COALESCE(TRY_CAST(NULLIF(regexp_extract(trim(MAX(CASE WHEN setting_key = 'due_date_grace_period' THEN setting_value END)), '^[+-]?[0-9]+', 0), '') AS INTEGER), 0) AS g,
        TRY_CAST(NULLIF(regexp_extract(trim(MAX(CASE WHEN setting_key = 'late_payment_fee' THEN setting_value END)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)', 0), '') AS DECIMAL(18,2)) AS fee
 FROM system_settings),
a AS (
  SELECT b.*, CAST(ceil(epoch(TIMESTAMP '2025-01-15 02:00:00' - CAST(b.due_date AS TIMESTAMP)) / 86400.0) AS INTEGER) AS d FROM billing b
),
p AS (
  SELECT a.*, s.g, s.fee,
    (s.g > 0 AND d > 0 AND d <= s.g) AS grace,
    CASE WHEN (s.g > 0 AND d > 0 AND d <= s.g) OR d <= 0 THEN CAST(0 AS DECIMAL(18,2))
         WHEN s.fee > 0 THEN s.fee
         ELSE CAST(COALESCE(ROUND(a.amount_due * LEAST(0.50, 0.10 + 0.02 * CAST(GREATEST(0, FLOOR((d - s.g - 30) / 30.0)) AS DECIMAL(10,0))), 2), 0) AS DECIMAL(18,2)) END AS pen
  FROM a, s
)

SELECT p.customer_id, COUNT(*) AS bills, CAST(SUM(p.amount_due) AS DECIMAL(18,2)) AS amount_owed,
  CAST(SUM(p.pen) AS DECIMAL(18,2)) AS penalties, MIN(p.due_date) AS oldest_due,
  CAST(MAX(DATE '2025-01-15' - p.due_date) AS INTEGER) AS max_days_late
FROM p JOIN customer_accounts ca ON p.customer_id = ca.id
WHERE p.status IN ('Unpaid', 'Overdue', 'Pending') AND p.due_date < DATE '2025-01-15'
GROUP BY p.customer_id
