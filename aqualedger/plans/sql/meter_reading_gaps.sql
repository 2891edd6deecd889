-- meter_reading_gaps: reference result in DuckDB SQL over the tables registered as views.
SELECT bill_id, customer_id, meter_number, previous_bill_id, expected_reading, previous_reading, previous_reading - expected_reading AS gap
FROM (
  SELECT *, LAG(bill_id) OVER w AS previous_bill_id, LAG(current_reading) OVER w AS expected_reading
  FROM billing
  WHERE meter_number IS NOT NULL AND status IS DISTINCT FROM 'Cancelled'
  WINDOW w AS (PARTITION BY customer_id, meter_number ORDER BY created_at, bill_id)
)
WHERE previous_reading <> expected_reading
