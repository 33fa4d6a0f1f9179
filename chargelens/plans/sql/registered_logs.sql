-- Log rows of registered stations, each once.
SELECT * FROM charge_logs WHERE station_name IN (SELECT station_name FROM charge_stations)
