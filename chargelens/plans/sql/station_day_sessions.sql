-- The busiest station's daily rows on 2024-03-14.
SELECT * FROM daily_charges WHERE station_name = '한빛광장 공영주차장' AND charge_date = DATE '2024-03-14'
