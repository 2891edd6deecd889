-- penalty_sweep: reference result in DuckDB SQL over the tables registered as views.
WITH s AS (SELECT COALESCE(TRY_CAST(NULLIF(regexp_extract(trim(MAX(CASE WHEN setting_key = 'due_date_grace_period' THEN setting_value END)), '^[+-]?[0-9]+', 0), '') AS INTEGER), 0) AS g,
        TRY_CAST(NULLIF(regexp_extract(trim(MAX(CASE WHEN setting_key = 'late_payment_fee' THEN setting_value END)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)', 0), '') AS DECIMAL(18,2)) AS fee
 FROM system_settings),
a AS (SELECT b.*, CAST(ceil(epoch(TIMESTAMP '2025-01-15 02:00:00' - CAST(b.due_date AS TIMESTAMP)) / 86400.0) AS INTEGER) AS d FROM billing b),
c AS (
  SELECT a.*, s.g, s.fee,
    COALESCE(a.status IN ('Unpaid', 'Pending') AND a.due_date < DATE '2025-01-15', false) AS cand,
    CASE WHEN a.d <= s.g THEN CAST(0 AS DECIMAL(18,2))
         WHEN s.fee > 0 THEN s.fee
         ELSE CAST(COALESCE(ROUND(a.amount_due * LEAST(0.50, 0.10 + 0.02 * CAST(GREATEST(0, FLOOR((d - s.g - 30) / 30.0)) AS DECIMAL(10,0))), 2), 0) AS DECIMAL(18,2)) END AS charge
  FROM a, s
)
SELECT bill_id,
  CASE WHEN cand AND status = 'Unpaid' THEN 'Overdue' ELSE status END AS status,
  CASE WHEN cand AND charge > 0 THEN charge ELSE penalty END AS penalty,
  NOT ((CASE WHEN cand AND status = 'Unpaid' THEN 'Overdue' ELSE status END) IS NOT DISTINCT FROM status
       AND (CASE WHEN cand AND charge > 0 THEN charge ELSE penalty END) IS NOT DISTINCT FROM penalty) AS changed
FROM c
