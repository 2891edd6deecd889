-- bill_statement: reference result in DuckDB SQL over the tables registered as views.
SELECT bill_id, customer_id, meter_number, previous_reading, current_reading, consumption,
  CAST(COALESCE(amount_due, 0) + COALESCE(penalty, 0) AS DECIMAL(18,2)) AS amount, penalty, status,
  strftime(due_date, '%Y-%m-%d') AS due_text, strftime(created_at, '%Y-%m-%d') AS created_text,
  strftime(updated_at, '%Y-%m-%d') AS updated_text
FROM billing
