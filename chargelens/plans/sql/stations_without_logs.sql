-- Registered names never seen in the log.
SELECT DISTINCT station_name FROM charge_stations WHERE station_name IS NOT NULL
  AND station_name NOT IN (SELECT station_name FROM charge_logs WHERE station_name IS NOT NULL)
ORDER BY station_name
