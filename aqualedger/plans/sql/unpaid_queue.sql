-- unpaid_queue: reference result in DuckDB SQL over the tables registered as views.
SELECT b.bill_id, b.customer_id, COALESCE(ca.first_name, '') || ' ' || COALESCE(ca.last_name, '') AS customer_name,
  b.meter_number, b.previous_reading, b.current_reading, b.consumption, b.amount_due, b.due_date
FROM billing b JOIN customer_accounts ca ON b.customer_id = ca.id WHERE b.status = 'Unpaid'
