-- audit_extract: reference result in DuckDB SQL over the tables registered as views.
SELECT al.id, al.timestamp,
  COALESCE(CASE WHEN ca.id IS NOT NULL THEN ca.username WHEN e.id IS NOT NULL THEN e.username END,
           CASE WHEN json_valid(al.details) AND json_type(al.details) = 'OBJECT' THEN json_extract_string(al.details, '$.username') END) AS user,
  al.action, al.details, al.ip_address
FROM audit_logs al
  LEFT JOIN customer_accounts ca ON al.user_id = ca.id
  LEFT JOIN employees e ON al.user_id = e.id AND ca.id IS NULL
WHERE al.timestamp BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
