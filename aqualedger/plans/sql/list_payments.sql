-- list_payments: reference result in DuckDB SQL over the tables registered as views.
SELECT id, customer_id, bill_id, payment_date, payment_method, amount_paid, penalty_paid, change_given, receipt_number, status, created_by FROM cashier_billing
