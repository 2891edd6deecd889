-- find_bills: reference result in DuckDB SQL over the tables registered as views.
SELECT b.bill_id, b.customer_id, COALESCE(ca.first_name, '') || ' ' || COALESCE(ca.last_name, '') AS customer_name,
  b.amount_due, b.penalty, b.due_date, b.status, b.created_at
FROM billing b JOIN customer_accounts ca ON b.customer_id = ca.id WHERE b.status = 'Overdue'
