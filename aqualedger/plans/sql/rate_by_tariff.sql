-- rate_by_tariff: reference result in DuckDB SQL over the tables registered as views.
WITH bands AS (SELECT * FROM water_rates WHERE is_active),
b AS (SELECT bill_id, consumption AS c FROM billing),
m AS (
  SELECT b.bill_id, b.c,
    (SELECT COALESCE(fixed_amount, b.c * rate_per_cubic_meter, 0) FROM bands
      WHERE consumption_min <= b.c AND (consumption_max IS NULL OR b.c <= consumption_max)
      ORDER BY consumption_min, id LIMIT 1) AS matched,
    EXISTS (SELECT 1 FROM bands WHERE consumption_min <= b.c AND (consumption_max IS NULL OR b.c <= consumption_max)) AS has_match,
    (SELECT rate_per_cubic_meter FROM bands WHERE consumption_min > 100 ORDER BY consumption_min, id LIMIT 1) AS over_rate,
    COALESCE((SELECT fixed_amount FROM bands WHERE consumption_min = 100 AND consumption_max = 100 ORDER BY consumption_min, id LIMIT 1), 3235) AS base,
    (SELECT COALESCE(fixed_amount, b.c * rate_per_cubic_meter) FROM bands ORDER BY consumption_min DESC, id DESC LIMIT 1) AS last_price
  FROM b
),
p AS (
  SELECT bill_id, c, has_match,
    CASE WHEN has_match THEN matched
         WHEN c > 100 THEN COALESCE(CASE WHEN over_rate IS NOT NULL THEN (c - 100) * over_rate + base ELSE last_price END, 0)
         ELSE 0 END AS price
  FROM m
)
SELECT bill_id, c AS consumption,
  CAST(CASE WHEN c IS NULL THEN NULL WHEN NOT has_match AND price = 0 THEN ROUND(c * 30, 2) ELSE ROUND(price, 2) END AS DECIMAL(18,2)) AS price
FROM p
