-- export_outstanding: reference result in DuckDB SQL over the tables registered as views.
SELECT b.bill_id, ca.first_name || ' ' || ca.last_name AS customer_name, ca.meter_number AS account_number, b.amount_due,
       CAST(DATE '2025-01-15' - b.due_date AS INTEGER) AS days_overdue,
       (SELECT MAX(payment_date) FROM cashier_billing cb WHERE cb.customer_id = b.customer_id) AS last_payment
FROM billing b JOIN customer_accounts ca ON b.customer_id = ca.id
WHERE b.status = 'Unpaid'
  AND CAST(b.due_date AS TIMESTAMP) BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
