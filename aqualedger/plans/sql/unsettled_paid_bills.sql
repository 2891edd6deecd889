-- unsettled_paid_bills: reference result in DuckDB SQL over the tables registered as views.
SELECT bill_id, customer_id, amount_due, status, payment_method FROM billing b
WHERE status IN ('Paid', 'paid')
  AND NOT EXISTS (SELECT 1 FROM cashier_billing cb WHERE cb.bill_id = b.bill_id)
  AND NOT EXISTS (SELECT 1 FROM payment_submissions ps WHERE ps.bill_id = b.bill_id AND ps.status = 'approved')
