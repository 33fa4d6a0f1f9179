-- Distinct start hours of the log.
SELECT DISTINCT CAST(hour(start_time) AS INTEGER) AS hour, CAST(hour(start_time) AS BIGINT) AS hour_id
FROM charge_logs WHERE start_time IS NOT NULL
