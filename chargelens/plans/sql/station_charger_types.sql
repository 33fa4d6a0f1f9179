-- Distinct (station, type) pairs of registered daily rows.
SELECT DISTINCT station_name, charger_type FROM daily_charges
WHERE station_name IN (SELECT station_name FROM charge_stations)
