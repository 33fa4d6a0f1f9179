-- The charge fact's rows apart from their free-valued ids: registered charges with a start on a daily-summary date.
SELECT station_name, CAST(start_time AS DATE) AS charge_date, CAST(hour(start_time) AS INTEGER) AS hour, energy_kwh
FROM charge_logs
WHERE start_time IS NOT NULL
  AND station_name IN (SELECT station_name FROM charge_stations)
  AND CAST(start_time AS DATE) IN (SELECT charge_date FROM daily_charges WHERE charge_date IS NOT NULL)
