-- Registered daily energy per station.
SELECT station_name, CAST(coalesce(sum(CAST(energy_kwh AS DECIMAL(22,4))), 0) AS DOUBLE) AS total_energy_kwh
FROM daily_charges WHERE station_name IN (SELECT station_name FROM charge_stations) GROUP BY 1
