-- proof_history: reference result in DuckDB SQL over the tables registered as views.
SELECT ps.id, ps.customer_id, ps.amount, ps.payment_method, ps.status, ps.created_at AS submission_date,
       ps.payment_proof AS file_path, ca.first_name || ' ' || ca.last_name AS customer_name, ca.meter_number
FROM payment_submissions ps JOIN customer_accounts ca ON ps.customer_id = ca.id
