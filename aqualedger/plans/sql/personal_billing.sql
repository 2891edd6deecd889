-- personal_billing: reference result in DuckDB SQL over the tables registered as views.
SELECT b.bill_id, b.customer_id, b.amount_due, b.due_date, CAST(b.created_at AS DATE) AS billing_date, b.status,
       b.consumption, b.current_reading, b.previous_reading, b.meter_number,
       ca.first_name || ' ' || ca.last_name AS customer_name
FROM billing b JOIN customer_accounts ca ON b.customer_id = ca.id
