-- Daily-summary names with no exactly equal registered name.
SELECT DISTINCT station_name FROM daily_charges WHERE station_name IS NOT NULL
  AND station_name NOT IN (SELECT station_name FROM charge_stations WHERE station_name IS NOT NULL)
ORDER BY station_name
