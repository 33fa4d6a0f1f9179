-- Fact energy and rows by district and type, with subtotals and a grand total.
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
j AS (SELECT dim.gu, fact.charger_type, fact.e, fact.n FROM fact JOIN dim ON fact.station_name = dim.station_name
      WHERE dim.gu IS NOT NULL)
SELECT 2 AS rollup_level, gu, charger_type, CAST(coalesce(sum(e), 0) AS DOUBLE) AS total_kwh, CAST(sum(n) AS BIGINT) AS sessions
FROM j GROUP BY gu, charger_type
UNION ALL
SELECT 1, gu, NULL, CAST(coalesce(sum(e), 0) AS DOUBLE), CAST(sum(n) AS BIGINT) FROM j GROUP BY gu
UNION ALL
SELECT 0, NULL, NULL, CAST(coalesce(sum(e), 0) AS DOUBLE), CAST(coalesce(sum(n), 0) AS BIGINT) FROM j
