-- billing_report: reference result in DuckDB SQL over the tables registered as views.
SELECT b.bill_id, ca.first_name || ' ' || ca.last_name AS customer, b.amount_due AS amount, b.status, b.due_date,
       b.payment_date AS paid_date
FROM billing b JOIN customer_accounts ca ON b.customer_id = ca.id
