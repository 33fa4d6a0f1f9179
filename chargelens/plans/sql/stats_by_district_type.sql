-- Daily-fact energy per district (of the station dimension) and charger type.
WITH dim AS (
  SELECT station_name, regexp_extract(address, '([가-힣]+구)', 1) AS gu FROM (
    SELECT *, row_number() OVER (
      PARTITION BY station_name
      ORDER BY address NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, capacity_kw NULLS FIRST,
               total_chargers NULLS FIRST, slow_chargers NULLS FIRST, fast_chargers NULLS FIRST,
               outlet_chargers NULLS FIRST) AS rn
    FROM charge_stations) WHERE rn = 1)
SELECT dim.gu, d.charger_type,
       CAST(coalesce(sum(CAST(d.energy_kwh AS DECIMAL(22,4))), 0) AS DOUBLE) AS total_kwh
FROM daily_charges d JOIN dim ON d.station_name = dim.station_name
WHERE d.charger_type IS NOT NULL AND d.charge_date IS NOT NULL AND dim.gu IS NOT NULL
GROUP BY 1, 2 ORDER BY total_kwh DESC, gu, charger_type
