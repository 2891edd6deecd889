-- collection_summary: reference result in DuckDB SQL over the tables registered as views.
WITH u AS (
  SELECT payment_date AS ts, 'Cashier Payment' AS source, amount_paid AS amount
  FROM cashier_billing WHERE payment_date IS NOT NULL
  UNION ALL
  SELECT created_at, 'Online Payment', amount FROM payment_submissions WHERE created_at IS NOT NULL
), s AS (
  SELECT printf('%d-W%02d', year(ts), (dayofyear(ts) - 1) // 7 + 1) AS period, source,
         SUM(amount) AS total, COUNT(*) AS n, CAST(SUM(amount) AS DOUBLE) / COUNT(amount) AS avg
  FROM u GROUP BY 1, 2
)
SELECT period, CAST(SUM(total) AS DECIMAL(18,2)) AS total, CAST(SUM(n) AS BIGINT) AS payments,
       AVG(avg) AS average, CAST(COUNT(*) AS INTEGER) AS sources
FROM s GROUP BY period
