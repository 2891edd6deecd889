-- bill_status_history: reference result in DuckDB SQL over the tables registered as views.
WITH statuses AS (SELECT ['Unpaid', 'Partially Paid', 'Paid', 'Overdue', 'Pending', 'Rejected', 'Cancelled'] AS known),
rows AS (
  SELECT id AS audit_id, "timestamp" AS valid_from, user_id AS changed_by,
    COALESCE(bill_id, CASE WHEN entity = 'billing' AND regexp_full_match(entity_id, '[0-9]{1,18}') THEN entity_id::BIGINT END) AS bill_id,
    CASE WHEN action = 'bill_created' THEN
           CASE WHEN json_valid(details) AND list_contains(known, json_extract_string(details, '$.status'))
                THEN json_extract_string(details, '$.status') ELSE 'Unpaid' END
         WHEN action IN ('payment_processed', 'payment_approved', 'Marked Bill as Paid') THEN 'Paid'
         WHEN action = 'payment_rejected' AND entity = 'billing' THEN 'Rejected'
         WHEN action = 'bill_status_updated' AND entity = 'billing' THEN 'Pending'
         WHEN list_contains(known, action) THEN action END AS status
  FROM audit_logs, statuses
),
changes AS (
  SELECT * FROM rows WHERE bill_id IS NOT NULL AND status IS NOT NULL
  QUALIFY status IS DISTINCT FROM LAG(status) OVER (PARTITION BY bill_id ORDER BY valid_from, audit_id)
)
SELECT audit_id, bill_id, status, valid_from,
  LEAD(valid_from) OVER (PARTITION BY bill_id ORDER BY valid_from, audit_id) AS valid_to, changed_by
FROM changes
