-- Energy per registry row of each district.
WITH reg AS (SELECT station_name, list_filter(regexp_split_to_array(address, '[\s\x{3000}]+'), lambda x: x <> '')[2] AS gu
             FROM charge_stations),
c AS (SELECT gu, count(*) AS station_count FROM reg WHERE gu IS NOT NULL GROUP BY gu),
e AS (SELECT reg.gu, CAST(coalesce(sum(CAST(d.energy_kwh AS DECIMAL(22,4))), 0) AS DOUBLE) AS energy_kwh
      FROM daily_charges d JOIN reg ON d.station_name = reg.station_name WHERE reg.gu IS NOT NULL GROUP BY 1)
SELECT c.gu, station_count, energy_kwh, energy_kwh / station_count AS avg_energy_per_station
FROM c JOIN e ON c.gu = e.gu ORDER BY avg_energy_per_station DESC, gu
