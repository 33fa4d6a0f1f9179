-- Per district of the station dimension: stations with daily facts, their energy, and the
-- energy per station rounded half away from zero (integer arithmetic on ten-thousandths).
WITH dim AS (
  SELECT station_name, address FROM (
    SELECT *, row_number() OVER (
      PARTITION BY station_name
      ORDER BY address NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, capacity_kw NULLS FIRST,
               total_chargers NULLS FIRST, slow_chargers NULLS FIRST, fast_chargers NULLS FIRST,
               outlet_chargers NULLS FIRST) AS rn
    FROM charge_stations) WHERE rn = 1),
per_station AS (
  SELECT d.station_name, sum(CAST(d.energy_kwh AS DECIMAL(22,4))) AS kwh
  FROM daily_charges d
  WHERE d.station_name IN (SELECT station_name FROM charge_stations)
    AND d.charger_type IS NOT NULL AND d.charge_date IS NOT NULL
  GROUP BY 1),
g AS (
  SELECT regexp_extract(dim.address, '([가-힣]+구)', 1) AS gu, count(DISTINCT p.station_name) AS n,
         CAST(round(coalesce(sum(p.kwh), 0) * 10000) AS BIGINT) AS t4
  FROM per_station p JOIN dim ON p.station_name = dim.station_name
  WHERE dim.address IS NOT NULL
  GROUP BY 1)
SELECT gu, n AS station_count, t4 / 10000.0 AS total_kwh,
       sign(t4) * ((abs(t4) + 50 * n) // (100 * n)) / 100.0 AS avg_kwh_per_station
FROM g ORDER BY total_kwh DESC, gu
