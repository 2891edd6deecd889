-- export_collections: reference result in DuckDB SQL over the tables registered as views.
SELECT CAST(payment_date AS DATE) AS date, CAST(SUM(amount_paid) AS DECIMAL(18,2)) AS total, COUNT(*) AS payments,
       CAST(SUM(amount_paid) AS DOUBLE) / COUNT(amount_paid) AS average
FROM cashier_billing
WHERE payment_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
GROUP BY 1
