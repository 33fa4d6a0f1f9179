-- Moments and linearly interpolated quartiles of every numeric input column.
WITH v AS (
  SELECT 'charge_stations' AS table_name, 'latitude' AS column_name, latitude AS x FROM charge_stations
  UNION ALL SELECT 'charge_stations', 'longitude', longitude FROM charge_stations
  UNION ALL SELECT 'charge_stations', 'capacity_kw', capacity_kw FROM charge_stations
  UNION ALL SELECT 'charge_stations', 'total_chargers', total_chargers FROM charge_stations
  UNION ALL SELECT 'charge_stations', 'slow_chargers', slow_chargers FROM charge_stations
  UNION ALL SELECT 'charge_stations', 'fast_chargers', fast_chargers FROM charge_stations
  UNION ALL SELECT 'charge_stations', 'outlet_chargers', outlet_chargers FROM charge_stations
  UNION ALL SELECT 'daily_charges', 'energy_kwh', energy_kwh FROM daily_charges
  UNION ALL SELECT 'charge_logs', 'energy_kwh', energy_kwh FROM charge_logs)
SELECT table_name, column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x)::DOUBLE AS min,
       quantile_cont(x, 0.25)::DOUBLE AS p25, quantile_cont(x, 0.5)::DOUBLE AS p50, quantile_cont(x, 0.75)::DOUBLE AS p75,
       max(x)::DOUBLE AS max
FROM v GROUP BY 1, 2
