-- Findings of the referential and grain checks, and the registered row counts.
WITH reg AS (SELECT DISTINCT station_name FROM charge_stations WHERE station_name IS NOT NULL)
SELECT 'unregistered_in_logs' AS check_name,
       (SELECT count(DISTINCT station_name) FROM charge_logs WHERE station_name IS NOT NULL AND station_name NOT IN (SELECT station_name FROM reg)) AS finding_count
UNION ALL SELECT 'unregistered_in_daily',
       (SELECT count(DISTINCT station_name) FROM daily_charges WHERE station_name IS NOT NULL AND station_name NOT IN (SELECT station_name FROM reg))
UNION ALL SELECT 'stations_without_logs',
       (SELECT count(*) FROM reg WHERE station_name NOT IN (SELECT station_name FROM charge_logs WHERE station_name IS NOT NULL))
UNION ALL SELECT 'stations_without_daily',
       (SELECT count(*) FROM reg WHERE station_name NOT IN (SELECT station_name FROM daily_charges WHERE station_name IS NOT NULL))
UNION ALL SELECT 'repeated_session_grain',
       (SELECT count(*) FROM (SELECT 1 FROM daily_charges WHERE charge_date IS NOT NULL AND station_name IS NOT NULL AND charger_type IS NOT NULL
                              GROUP BY charge_date, station_name, charger_type HAVING count(*) >= 2))
UNION ALL SELECT 'registered_log_rows', (SELECT count(*) FROM charge_logs WHERE station_name IN (SELECT station_name FROM reg))
UNION ALL SELECT 'registered_daily_rows', (SELECT count(*) FROM daily_charges WHERE station_name IN (SELECT station_name FROM reg))
