-- Every logged charge of the busiest station.
SELECT * FROM charge_logs WHERE station_name = '한빛광장 공영주차장'
