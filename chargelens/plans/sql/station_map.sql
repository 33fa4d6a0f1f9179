-- Located stations of the station dimension, idle ones included.
WITH dim AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY station_name
      ORDER BY address NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, capacity_kw NULLS FIRST,
               total_chargers NULLS FIRST, slow_chargers NULLS FIRST, fast_chargers NULLS FIRST,
               outlet_chargers NULLS FIRST) AS rn
    FROM charge_stations) WHERE rn = 1)
SELECT station_name, regexp_extract(address, '([가-힣]+구)', 1) AS gu, latitude, longitude, capacity_kw, total_chargers
FROM dim WHERE latitude IS NOT NULL AND longitude IS NOT NULL
