-- Energy per district and type, with the district total.
WITH j AS (SELECT list_filter(regexp_split_to_array(s.address, '[\s\x{3000}]+'), lambda x: x <> '')[2] AS gu,
                  d.charger_type, d.energy_kwh
           FROM daily_charges d JOIN charge_stations s ON d.station_name = s.station_name),
g AS (SELECT gu, charger_type, coalesce(sum(CAST(energy_kwh AS DECIMAL(22,4))), 0) AS e FROM j
      WHERE gu IS NOT NULL AND charger_type IS NOT NULL GROUP BY 1, 2)
SELECT gu, charger_type, CAST(e AS DOUBLE) AS energy_kwh, CAST(sum(e) OVER (PARTITION BY gu) AS DOUBLE) AS gu_total_kwh
FROM g ORDER BY gu_total_kwh DESC, gu, energy_kwh DESC, charger_type
