-- Registry rows whose two district rules differ.
SELECT * FROM (
  SELECT station_name, address, regexp_extract(address, '([가-힣]+구)', 1) AS gu_pattern,
         list_filter(regexp_split_to_array(address, '[\s\x{3000}]+'), lambda x: x <> '')[2] AS gu_token
  FROM charge_stations) WHERE gu_pattern IS DISTINCT FROM gu_token
