-- Distinct non-NULL station names per input table.
SELECT 'charge_stations' AS table_name, count(DISTINCT station_name) AS station_count FROM charge_stations
UNION ALL SELECT 'daily_charges', count(DISTINCT station_name) FROM daily_charges
UNION ALL SELECT 'charge_logs', count(DISTINCT station_name) FROM charge_logs
