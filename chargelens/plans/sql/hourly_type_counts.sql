-- Each registered charge counted once per non-NULL type its station has.
WITH types AS (SELECT DISTINCT station_name, charger_type FROM daily_charges
               WHERE station_name IN (SELECT station_name FROM charge_stations) AND charger_type IS NOT NULL)
SELECT CAST(hour(l.start_time) AS INTEGER) AS hour, t.charger_type, count(*) AS session_count
FROM charge_logs l JOIN types t ON l.station_name = t.station_name
WHERE l.start_time IS NOT NULL GROUP BY 1, 2
