-- pending_bills: reference result in DuckDB SQL over the tables registered as views.
SELECT bill_id, customer_id, amount_due, penalty, due_date, created_at FROM billing WHERE status = 'Pending'
