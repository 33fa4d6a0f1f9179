-- Registered daily energy per district, paired with every registry row of the name.
WITH reg AS (SELECT station_name, list_filter(regexp_split_to_array(address, '[\s\x{3000}]+'), lambda x: x <> '')[2] AS gu
             FROM charge_stations WHERE station_name IS NOT NULL)
SELECT reg.gu, CAST(coalesce(sum(CAST(d.energy_kwh AS DECIMAL(22,4))), 0) AS DOUBLE) AS energy_kwh
FROM daily_charges d JOIN reg ON d.station_name = reg.station_name
WHERE reg.gu IS NOT NULL GROUP BY 1 ORDER BY energy_kwh DESC, gu
