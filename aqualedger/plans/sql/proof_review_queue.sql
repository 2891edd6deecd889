-- proof_review_queue: reference result in DuckDB SQL over the tables registered as views.
SELECT cf.id AS file_id, ps.id AS submission_id, cf.customer_id, COALESCE(ca.first_name, '') || ' ' || COALESCE(ca.last_name, '') AS customer_name,
  cf.file_path, ps.status AS submission_status, cf.created_at
FROM customer_files cf JOIN customer_accounts ca ON cf.customer_id = ca.id
LEFT JOIN payment_submissions ps ON cf.customer_id = ps.customer_id AND cf.file_path = ps.payment_proof
WHERE ps.status = 'pending' OR ps.status IS NULL
