-- active_rates: reference result in DuckDB SQL over the tables registered as views.
SELECT id, consumption_min, consumption_max, rate_per_cubic_meter, fixed_amount FROM water_rates WHERE is_active
