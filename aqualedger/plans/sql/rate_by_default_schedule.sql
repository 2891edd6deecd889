-- rate_by_default_schedule: reference result in DuckDB SQL over the tables registered as views.
WITH b AS (SELECT bill_id, consumption AS c, CAST(floor(consumption) AS INTEGER) AS f FROM billing)
SELECT bill_id, c AS consumption, CAST(CASE
  WHEN c IS NULL THEN NULL
  WHEN c < 10 THEN 0
  WHEN c <= 100 THEN (
    SELECT 267 + COALESCE(SUM(CASE WHEN u <= 20 THEN 28 WHEN u <= 30 THEN 30 WHEN u <= 40 THEN 32
                          WHEN u IN (41, 42, 45, 48, 50, 51, 53, 55, 58, 60, 63, 65, 67, 99)
                               OR (u BETWEEN 70 AND 96 AND u % 2 = 0) THEN 35 ELSE 34 END), 0)
    FROM range(11, 101) r(u) WHERE u <= b.f)
  ELSE ROUND(3235 + 34.45 * (c - 100), 2) END AS DECIMAL(18,2)) AS price
FROM b
