-- Names on two or more registry rows.
SELECT station_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM charge_stations s2 WHERE s2.station_name = s.station_name)) AS distinct_rows,
       count(DISTINCT address) AS distinct_addresses
FROM charge_stations s WHERE station_name IS NOT NULL GROUP BY station_name HAVING count(*) >= 2
