-- Fast, slow and other fact energy per station.
WITH dim AS (
  SELECT station_name, regexp_extract(address, '([가-힣]+구)', 1) AS gu, total_chargers FROM (
    SELECT *, row_number() OVER (
      PARTITION BY station_name
      ORDER BY address NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, capacity_kw NULLS FIRST,
               total_chargers NULLS FIRST, slow_chargers NULLS FIRST, fast_chargers NULLS FIRST,
               outlet_chargers NULLS FIRST) AS rn
    FROM charge_stations) WHERE rn = 1),
fact AS (
  SELECT station_name, charger_type, charge_date, sum(CAST(energy_kwh AS DECIMAL(22,4))) AS e, count(*) AS n
  FROM daily_charges WHERE station_name IN (SELECT station_name FROM charge_stations)
    AND charger_type IS NOT NULL AND charge_date IS NOT NULL GROUP BY ALL)
SELECT station_name,
       CAST(coalesce(sum(e) FILTER (WHERE charger_type = '급속'), 0) AS DOUBLE) AS fast_kwh,
       CAST(coalesce(sum(e) FILTER (WHERE charger_type = '완속'), 0) AS DOUBLE) AS slow_kwh,
       CAST(coalesce(sum(e) FILTER (WHERE charger_type NOT IN ('급속', '완속')), 0) AS DOUBLE) AS other_kwh
FROM fact GROUP BY 1
