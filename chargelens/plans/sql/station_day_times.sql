-- The busiest station's charges starting on 2024-03-14.
SELECT * FROM charge_logs WHERE station_name = '한빛광장 공영주차장' AND CAST(start_time AS DATE) = DATE '2024-03-14'
