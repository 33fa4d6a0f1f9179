-- Registry rows whose name contains 공영주차장.
SELECT * FROM charge_stations WHERE regexp_matches(station_name, '공영주차장')
