-- proof_bill_link: reference result in DuckDB SQL over the tables registered as views.
SELECT file_id, submission_id, bill_id, amount, payment_method, notes, submitted_at FROM (
  SELECT cf.id AS file_id, ps.id AS submission_id, ps.bill_id, ps.amount, ps.payment_method, ps.notes, ps.created_at AS submitted_at,
    row_number() OVER (PARTITION BY cf.id ORDER BY ps.id) AS rn
  FROM customer_files cf JOIN payment_submissions ps ON cf.customer_id = ps.customer_id AND cf.file_path = ps.payment_proof
) WHERE rn = 1
