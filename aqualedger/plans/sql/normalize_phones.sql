-- normalize_phones: reference result in DuckDB SQL over the tables registered as views.
SELECT id, phone_number, CASE WHEN b LIKE '+63%' THEN '63' || substr(b, 4) WHEN b LIKE '09%' THEN '639' || substr(b, 3)
             WHEN b LIKE '63%' THEN b WHEN b LIKE '9%' THEN '639' || substr(b, 2) ELSE b END AS phone_key, COALESCE(regexp_full_match(CASE WHEN b LIKE '+63%' THEN '63' || substr(b, 4) WHEN b LIKE '09%' THEN '639' || substr(b, 3)
             WHEN b LIKE '63%' THEN b WHEN b LIKE '9%' THEN '639' || substr(b, 2) ELSE b END, '63[0-9]{10}'), false) AS valid
FROM (SELECT id, phone_number, regexp_replace(phone_number, '[\s\-]+', '', 'g') AS b FROM customer_accounts)
