-- One row per station name: the smallest registry row (columns left to right, NULL lowest),
-- its first Hangul word ending in 구 as district, and a 60-bit MD5 id.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY station_name
    ORDER BY address NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, capacity_kw NULLS FIRST,
             total_chargers NULLS FIRST, slow_chargers NULLS FIRST, fast_chargers NULLS FIRST,
             outlet_chargers NULLS FIRST) AS rn
  FROM charge_stations)
SELECT station_name, address, latitude, longitude, capacity_kw, total_chargers, slow_chargers,
       fast_chargers, outlet_chargers,
       regexp_extract(address, '([가-힣]+구)', 1) AS gu,
       CASE WHEN station_name IS NULL THEN -1 ELSE ('0x' || substr(md5(station_name), 1, 15))::BIGINT END AS station_id
FROM ranked WHERE rn = 1
