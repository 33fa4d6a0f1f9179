-- Registered charges and energy by ISO weekday and start hour.
SELECT CAST(isodow(start_time) AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS charges,
       CAST(coalesce(sum(CAST(energy_kwh AS DECIMAL(22,4))), 0) AS DOUBLE) AS energy_kwh
FROM charge_logs WHERE station_name IN (SELECT station_name FROM charge_stations) AND start_time IS NOT NULL
GROUP BY 1, 2
