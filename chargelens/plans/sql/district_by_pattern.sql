-- Every registry row with its first Hangul word ending in 구.
SELECT station_name, address, regexp_extract(address, '([가-힣]+구)', 1) AS gu FROM charge_stations
