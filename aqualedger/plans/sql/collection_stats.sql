-- collection_stats: reference result in DuckDB SQL over the tables registered as views.
SELECT COUNT(*) AS total_transactions, CAST(SUM(amount_paid) AS DECIMAL(18,2)) AS total_collections,
       CAST(SUM(amount_paid) AS DOUBLE) / COUNT(amount_paid) AS average_payment, MIN(amount_paid) AS min_payment, MAX(amount_paid) AS max_payment
FROM cashier_billing WHERE payment_date IS NOT NULL
