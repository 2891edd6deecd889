-- receivables_aging: reference result in DuckDB SQL over the tables registered as views.
SELECT customer_id, COUNT(*) AS open_bills,
  CAST(COALESCE(SUM(owed) FILTER (WHERE d <= 0), 0) AS DECIMAL(18,2)) AS current,
  CAST(COALESCE(SUM(owed) FILTER (WHERE d BETWEEN 1 AND 30), 0) AS DECIMAL(18,2)) AS days_1_30,
  CAST(COALESCE(SUM(owed) FILTER (WHERE d BETWEEN 31 AND 60), 0) AS DECIMAL(18,2)) AS days_31_60,
  CAST(COALESCE(SUM(owed) FILTER (WHERE d BETWEEN 61 AND 90), 0) AS DECIMAL(18,2)) AS days_61_90,
  CAST(COALESCE(SUM(owed) FILTER (WHERE d >= 91), 0) AS DECIMAL(18,2)) AS days_over_90,
  CAST(SUM(owed) AS DECIMAL(18,2)) AS total_owed
FROM (SELECT customer_id, COALESCE(DATE '2025-01-15' - due_date, 0) AS d, COALESCE(amount_due, 0) + COALESCE(penalty, 0) AS owed
      FROM billing WHERE status IN ('Unpaid', 'Overdue', 'Pending', 'Partially Paid'))
GROUP BY customer_id
