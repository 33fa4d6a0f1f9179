-- Energy (exact at four decimals) and row count per registered station, type and date.
SELECT d.station_name, d.charger_type, d.charge_date,
       CAST(sum(CAST(d.energy_kwh AS DECIMAL(22,4))) AS DOUBLE) AS energy_kwh,
       count(*) AS session_count
FROM daily_charges d
WHERE d.station_name IN (SELECT station_name FROM charge_stations WHERE station_name IS NOT NULL)
  AND d.charger_type IS NOT NULL AND d.charge_date IS NOT NULL
GROUP BY ALL
