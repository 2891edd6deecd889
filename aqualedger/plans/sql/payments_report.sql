-- payments_report: reference result in DuckDB SQL over the tables registered as views.
SELECT ps.id, ca.first_name || ' ' || ca.last_name AS customer, ps.amount, ps.payment_method, ps.created_at AS date, ps.status
FROM payment_submissions ps JOIN customer_accounts ca ON ps.customer_id = ca.id
