-- due_urgency: reference result in DuckDB SQL over the tables registered as views.
SELECT b.bill_id, b.customer_id, b.amount_due, b.due_date, b.status, ca.first_name || ' ' || ca.last_name AS customer_name,
       CASE WHEN b.due_date < DATE '2025-01-15' THEN 'Overdue'
            WHEN b.due_date <= DATE '2025-01-15' + INTERVAL 7 DAY THEN 'Due Soon' ELSE 'Not Due' END AS urgency
FROM billing b JOIN customer_accounts ca ON b.customer_id = ca.id
WHERE b.status IN ('Pending', 'Overdue')
