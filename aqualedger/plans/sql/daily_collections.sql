-- daily_collections: reference result in DuckDB SQL over the tables registered as views.
SELECT date, source, CAST(SUM(amount) AS DECIMAL(18,2)) AS total, COUNT(*) AS payments, CAST(SUM(amount) AS DOUBLE) / COUNT(amount) AS average
FROM (
  SELECT CAST(payment_date AS DATE) AS date, 'Cashier Payment' AS source, amount_paid AS amount
  FROM cashier_billing WHERE payment_date IS NOT NULL
  UNION ALL
  SELECT CAST(created_at AS DATE), 'Online Payment', amount
  FROM payment_submissions WHERE status = 'approved' AND created_at IS NOT NULL
) u
GROUP BY date, source
