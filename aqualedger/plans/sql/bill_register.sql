-- bill_register: reference result in DuckDB SQL over the tables registered as views.
SELECT b.bill_id, cb.id AS payment_id, b.customer_id, COALESCE(ca.first_name, '') || ' ' || COALESCE(ca.last_name, '') AS customer_name,
  ca.birthdate, ca.province, ca.city, ca.barangay, ca.street, b.amount_due, b.status, b.created_at,
  cb.receipt_number, cb.payment_date, cb.amount_paid, cb.penalty_paid
FROM billing b JOIN customer_accounts ca ON b.customer_id = ca.id LEFT JOIN cashier_billing cb ON cb.bill_id = b.bill_id
