-- Registered logged energy per start hour, over start dates present in the daily summaries.
SELECT CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(coalesce(sum(CAST(energy_kwh AS DECIMAL(22,4))), 0) AS DOUBLE) AS total_kwh
FROM charge_logs
WHERE start_time IS NOT NULL
  AND station_name IN (SELECT station_name FROM charge_stations)
  AND CAST(start_time AS DATE) IN (SELECT charge_date FROM daily_charges WHERE charge_date IS NOT NULL)
GROUP BY 1 ORDER BY 1
