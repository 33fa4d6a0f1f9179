-- Session rows per charger type at hour 0, present only when some charge starts in hour 0.
SELECT 0 AS hour, charger_type, sum(1)::BIGINT AS total_sessions
FROM daily_charges
WHERE station_name IN (SELECT station_name FROM charge_stations)
  AND charger_type IS NOT NULL AND charge_date IS NOT NULL
  AND EXISTS (SELECT 1 FROM charge_logs WHERE start_time IS NOT NULL AND hour(start_time) = 0)
GROUP BY charger_type ORDER BY 1, 2
