-- Non-NULL readings per type and their percentage.
WITH t AS (SELECT charger_type, count(energy_kwh) AS c FROM daily_charges
           WHERE station_name IN (SELECT station_name FROM charge_stations) AND charger_type IS NOT NULL GROUP BY 1)
SELECT charger_type, c AS count,
       CASE WHEN sum(c) OVER () = 0 THEN NULL ELSE 100.0 * c / sum(c) OVER () END AS ratio
FROM t ORDER BY count DESC, charger_type
