-- Stations with at least one percent of all log rows, with their counts.
SELECT station_name, count(*) AS charges FROM charge_logs WHERE station_name IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM charge_logs)
