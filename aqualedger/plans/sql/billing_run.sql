-- billing_run: reference result in DuckDB SQL over the tables registered as views.
WITH r AS (SELECT DISTINCT * FROM readings),
v AS (
  SELECT r.seq, r.customer_id, r.role, r.due_date, ca.id AS acct, ca.birthdate, ca.credit_balance,
         r.previous_reading AS p_raw, r.current_reading AS c_raw,
         regexp_replace(r.previous_reading, '^\s+|\s+$', '', 'g') AS pt,
         regexp_replace(r.current_reading, '^\s+|\s+$', '', 'g') AS ct
  FROM r LEFT JOIN customer_accounts ca ON r.customer_id = ca.id
),
p AS (
  SELECT v.*,
    CASE WHEN regexp_full_match(pt, '[0-9]+(\.[0-9]+)?') THEN CAST(pt AS DECIMAL(12,2)) END AS prev,
    CASE WHEN regexp_full_match(ct, '[0-9]+(\.[0-9]+)?') THEN CAST(ct AS DECIMAL(12,2)) END AS curr
  FROM v
),
c1 AS (
  SELECT p.*,
    CASE WHEN customer_id IS NULL OR p_raw IS NULL OR pt = '' OR c_raw IS NULL OR ct = '' OR due_date IS NULL THEN 'missing_field'
         WHEN prev IS NULL OR curr IS NULL THEN 'invalid_reading'
         WHEN curr < prev THEN 'reading_decrease'
         WHEN acct IS NULL THEN 'unknown_customer' END AS r1
  FROM p
),
firsts AS (SELECT customer_id, MIN(seq) AS first_seq FROM c1 WHERE r1 IS NULL AND role = 'encoder' GROUP BY customer_id),
c2 AS (
  SELECT c1.*,
    CASE WHEN r1 IS NOT NULL THEN r1
         WHEN role = 'encoder' AND (
              EXISTS (SELECT 1 FROM billing b WHERE b.customer_id = c1.customer_id
                        AND date_trunc('month', b.created_at) = TIMESTAMP '2025-01-01 00:00:00'
                        AND b.status IS DISTINCT FROM 'Cancelled')
              OR c1.seq > (SELECT first_seq FROM firsts f WHERE f.customer_id = c1.customer_id)) THEN 'already_billed'
    END AS reason,
    curr - prev AS consumption
  FROM c1
),
bands AS (SELECT * FROM water_rates WHERE is_active),
priced AS (
  SELECT c2.*,
    EXISTS (SELECT 1 FROM bands WHERE consumption_min <= c2.consumption AND (consumption_max IS NULL OR c2.consumption <= consumption_max)) AS has_match,
    (SELECT COALESCE(fixed_amount, c2.consumption * rate_per_cubic_meter, 0) FROM bands
      WHERE consumption_min <= c2.consumption AND (consumption_max IS NULL OR c2.consumption <= consumption_max)
      ORDER BY consumption_min, id LIMIT 1) AS matched,
    (SELECT rate_per_cubic_meter FROM bands WHERE consumption_min > 100 ORDER BY consumption_min, id LIMIT 1) AS over_rate,
    COALESCE((SELECT fixed_amount FROM bands WHERE consumption_min = 100 AND consumption_max = 100 ORDER BY id LIMIT 1), 3235) AS base,
    (SELECT COALESCE(fixed_amount, c2.consumption * rate_per_cubic_meter) FROM bands ORDER BY consumption_min DESC, id DESC LIMIT 1) AS last_price
  FROM c2 WHERE reason IS NULL
),
tariff AS (
  SELECT seq, CASE WHEN has_match THEN matched WHEN consumption > 100 THEN COALESCE(CASE WHEN over_rate IS NOT NULL THEN (consumption - 100) * over_rate + base ELSE last_price END, 0) ELSE 0 END AS raw_price,
         has_match, consumption, birthdate, customer_id, credit_balance
  FROM priced
),
gross AS (
  SELECT seq, customer_id, credit_balance,
    ROUND(CASE WHEN COALESCE((2025 - year(birthdate) - CASE WHEN 115 < month(birthdate) * 100 + day(birthdate) THEN 1 ELSE 0 END) >= 60, false)
               THEN price * 0.95 ELSE price END, 2) AS gross_amount
  FROM (SELECT *, ROUND(CASE WHEN NOT has_match AND raw_price = 0 THEN consumption * 30 ELSE raw_price END, 2) AS price FROM tariff)
),
credit AS (
  SELECT seq, gross_amount,
    GREATEST(0, COALESCE(credit_balance, 0) - COALESCE(SUM(gross_amount) OVER (PARTITION BY customer_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS available
  FROM gross
)
SELECT c2.seq, c2.customer_id, c2.reason, CAST(c2.consumption AS DECIMAL(12,2)) AS consumption,
  CAST(cr.gross_amount AS DECIMAL(18,2)) AS gross_amount,
  CAST(LEAST(cr.gross_amount, cr.available) AS DECIMAL(18,2)) AS credit_applied,
  CAST(cr.gross_amount - LEAST(cr.gross_amount, cr.available) AS DECIMAL(18,2)) AS amount_due,
  CASE WHEN cr.seq IS NULL THEN NULL WHEN cr.available = 0 THEN 'Unpaid' WHEN cr.available >= cr.gross_amount THEN 'Paid' ELSE 'Partially Paid' END AS status
FROM c2 LEFT JOIN credit cr ON c2.seq = cr.seq
