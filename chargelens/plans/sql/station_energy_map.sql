-- Station totals once per registry row of the name, with coordinates.
WITH e AS (SELECT station_name, CAST(coalesce(sum(CAST(energy_kwh AS DECIMAL(22,4))), 0) AS DOUBLE) AS total_energy_kwh
           FROM daily_charges WHERE station_name IN (SELECT station_name FROM charge_stations) GROUP BY 1)
SELECT e.station_name, s.latitude, s.longitude, e.total_energy_kwh
FROM e JOIN charge_stations s ON e.station_name = s.station_name
ORDER BY total_energy_kwh DESC, station_name NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST
