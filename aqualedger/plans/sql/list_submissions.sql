-- list_submissions: reference result in DuckDB SQL over the tables registered as views.
SELECT id, bill_id, customer_id, amount, payment_proof, payment_method, reference_number, status, submitted_at FROM payment_submissions
