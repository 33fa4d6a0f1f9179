-- The first ten log rows ordered by all four columns, NULL first.
SELECT * FROM charge_logs
ORDER BY station_name NULLS FIRST, start_time NULLS FIRST, end_time NULLS FIRST, energy_kwh NULLS FIRST LIMIT 10
