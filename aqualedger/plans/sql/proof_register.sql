-- proof_register: reference result in DuckDB SQL over the tables registered as views.
SELECT cf.id, cf.customer_id, COALESCE(ca.first_name, '') || ' ' || COALESCE(ca.last_name, '') AS customer_name, ca.email,
  cf.file_name, cf.file_path, cf.file_type, cf.file_size, cf.created_at
FROM customer_files cf JOIN customer_accounts ca ON cf.customer_id = ca.id
