-- Charge hours over installed charger hours across the log's span.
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
span AS (SELECT date_diff('day', min(CAST(start_time AS DATE)), max(CAST(start_time AS DATE))) + 1 AS d
         FROM charge_logs WHERE start_time IS NOT NULL),
per AS (SELECT station_name, count(*) AS charges, sum(epoch_us(end_time) - epoch_us(start_time)) AS us
        FROM charge_logs WHERE station_name IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
          AND end_time >= start_time GROUP BY 1)
SELECT dim.station_name, dim.total_chargers, coalesce(per.charges, 0) AS charges,
       coalesce(per.us, 0) / 3.6e9 AS charge_hours,
       CASE WHEN dim.total_chargers IS NULL OR dim.total_chargers = 0 THEN NULL
            ELSE (coalesce(per.us, 0) / 3.6e9) / (dim.total_chargers * 24.0 * (SELECT d FROM span)) END AS utilization
FROM dim LEFT JOIN per ON dim.station_name = per.station_name WHERE dim.station_name IS NOT NULL
