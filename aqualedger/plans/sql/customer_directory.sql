-- customer_directory: reference result in DuckDB SQL over the tables registered as views.
SELECT id, first_name, last_name, street, barangay, city, province, birthdate, meter_number, email, phone_number, senior_citizen, status, created_at FROM customer_accounts
