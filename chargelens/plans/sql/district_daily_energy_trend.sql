-- Daily fact energy per district and its trailing seven-calendar-day average.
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
    AND charger_type IS NOT NULL AND charge_date IS NOT NULL GROUP BY ALL),
g AS (SELECT dim.gu, fact.charge_date, coalesce(sum(fact.e), 0) AS e
      FROM fact JOIN dim ON fact.station_name = dim.station_name WHERE dim.gu IS NOT NULL GROUP BY 1, 2)
SELECT a.gu, a.charge_date, CAST(a.e AS DOUBLE) AS energy_kwh,
       CAST((SELECT sum(b.e) FROM g b WHERE b.gu = a.gu AND b.charge_date BETWEEN a.charge_date - 6 AND a.charge_date) AS DOUBLE) / 7 AS avg_7d_kwh
FROM g a
