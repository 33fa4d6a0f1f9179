-- Registered logged energy per start hour, all dates.
SELECT CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(coalesce(sum(CAST(energy_kwh AS DECIMAL(22,4))), 0) AS DOUBLE) AS energy_kwh
FROM charge_logs WHERE station_name IN (SELECT station_name FROM charge_stations) AND start_time IS NOT NULL
GROUP BY 1 ORDER BY 1
