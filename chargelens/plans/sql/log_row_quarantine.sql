-- Log rows with every reason the warehouse cannot place them or their values are impossible.
WITH f AS (
  SELECT l.*,
    list_filter([
      CASE WHEN l.station_name IS NULL OR l.station_name NOT IN (SELECT station_name FROM charge_stations WHERE station_name IS NOT NULL) THEN 'unregistered' END,
      CASE WHEN l.start_time IS NULL THEN 'no_start' END,
      CASE WHEN l.end_time IS NULL THEN 'no_end' END,
      CASE WHEN l.end_time < l.start_time THEN 'negative_duration' END,
      CASE WHEN l.energy_kwh IS NULL THEN 'no_energy' END,
      CASE WHEN l.start_time IS NOT NULL AND CAST(l.start_time AS DATE) NOT IN (SELECT charge_date FROM daily_charges WHERE charge_date IS NOT NULL) THEN 'date_not_in_daily' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM charge_logs l)
SELECT station_name, start_time, end_time, energy_kwh, reasons FROM f WHERE len(reasons) > 0
