-- Energy per type and its percentage of the total.
WITH t AS (SELECT charger_type, coalesce(sum(CAST(energy_kwh AS DECIMAL(22,4))), 0) AS e FROM daily_charges
           WHERE station_name IN (SELECT station_name FROM charge_stations) AND charger_type IS NOT NULL GROUP BY 1)
SELECT charger_type, CAST(e AS DOUBLE) AS energy_kwh,
       CASE WHEN sum(e) OVER () = 0 THEN NULL ELSE 100.0 * CAST(e AS DOUBLE) / CAST(sum(e) OVER () AS DOUBLE) END AS ratio
FROM t ORDER BY energy_kwh DESC, charger_type
