-- Every log row with its duration in hours and hours times reading.
SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 3.6e9 AS duration_h,
       (epoch_us(end_time) - epoch_us(start_time)) / 3.6e9 * energy_kwh AS calc_kwh
FROM charge_logs
