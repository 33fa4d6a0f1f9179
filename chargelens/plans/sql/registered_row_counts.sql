-- Usage rows whose name is registered.
SELECT 'charge_logs' AS table_name, count(*) AS row_count FROM charge_logs
WHERE station_name IN (SELECT station_name FROM charge_stations)
UNION ALL
SELECT 'daily_charges', count(*) FROM daily_charges WHERE station_name IN (SELECT station_name FROM charge_stations)
