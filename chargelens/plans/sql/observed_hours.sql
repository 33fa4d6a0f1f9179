-- Distinct start hours of registered log rows, NULL included.
SELECT DISTINCT CAST(hour(start_time) AS INTEGER) AS hour FROM charge_logs
WHERE station_name IN (SELECT station_name FROM charge_stations) ORDER BY hour NULLS FIRST
