-- Daily-fact energy and summary rows per charger type, most energy first.
SELECT charger_type,
       CAST(coalesce(sum(CAST(energy_kwh AS DECIMAL(22,4))), 0) AS DOUBLE) AS total_energy,
       count(*)::BIGINT AS total_sessions
FROM daily_charges
WHERE station_name IN (SELECT station_name FROM charge_stations)
  AND charger_type IS NOT NULL AND charge_date IS NOT NULL
GROUP BY 1 ORDER BY total_energy DESC, charger_type
