-- approval_actions: reference result in DuckDB SQL over the tables registered as views.
SELECT id AS request_id, timestamp AS date, 'User ' || user_id AS requestor, action AS type, 'System' AS approver,
  CASE WHEN contains(action, 'approve') THEN 'Approved' WHEN contains(action, 'reject') THEN 'Rejected' ELSE 'Pending' END AS status
FROM audit_logs WHERE contains(action, 'approve') OR contains(action, 'reject') OR contains(action, 'request')
