-- employee_directory: reference result in DuckDB SQL over the tables registered as views.
SELECT id, first_name, last_name, email, role FROM employees
