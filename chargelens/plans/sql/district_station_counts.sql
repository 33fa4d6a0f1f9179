-- Registry rows per second address word (runs of any white space split words).
SELECT gu, count(*) AS station_count FROM (
  SELECT list_filter(regexp_split_to_array(address, '[\s\x{3000}]+'), lambda x: x <> '')[2] AS gu FROM charge_stations)
WHERE gu IS NOT NULL GROUP BY gu ORDER BY station_count DESC, gu
