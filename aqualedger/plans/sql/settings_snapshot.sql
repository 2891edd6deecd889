-- settings_snapshot: reference result in DuckDB SQL over the tables registered as views.
WITH v AS (
  SELECT MAX(CASE WHEN setting_key = 'system_name' THEN setting_value END) AS system_name,
         MAX(CASE WHEN setting_key = 'company_name' THEN setting_value END) AS company_name,
         MAX(CASE WHEN setting_key = 'contact_email' THEN setting_value END) AS contact_email,
         MAX(CASE WHEN setting_key = 'late_payment_fee' THEN setting_value END) AS fee,
         MAX(CASE WHEN setting_key = 'due_date_grace_period' THEN setting_value END) AS grace,
         MAX(CASE WHEN setting_key = 'max_login_attempts' THEN setting_value END) AS attempts,
         MAX(CASE WHEN setting_key = 'email_notifications' THEN setting_value END) AS notify
  FROM system_settings
)
SELECT system_name, company_name, contact_email,
  TRY_CAST(NULLIF(regexp_extract(trim(fee), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)', 0), '') AS DECIMAL(18,2)) AS late_payment_fee,
  COALESCE(TRY_CAST(NULLIF(regexp_extract(trim(grace), '^[+-]?[0-9]+', 0), '') AS INTEGER), 0) AS due_date_grace_period,
  COALESCE(NULLIF(TRY_CAST(NULLIF(regexp_extract(trim(attempts), '^[+-]?[0-9]+', 0), '') AS INTEGER), 0), 3) AS max_login_attempts,
  COALESCE(notify = 'true', false) AS email_notifications
FROM v
