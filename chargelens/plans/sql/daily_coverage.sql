-- Daily rows, log rows and log energy per date.
WITH d AS (SELECT charge_date, count(*) AS n FROM daily_charges WHERE charge_date IS NOT NULL GROUP BY 1),
l AS (SELECT CAST(start_time AS DATE) AS charge_date, count(*) AS n, sum(CAST(energy_kwh AS DECIMAL(22,4))) AS e
      FROM charge_logs WHERE start_time IS NOT NULL GROUP BY 1)
SELECT coalesce(d.charge_date, l.charge_date) AS charge_date, coalesce(d.n, 0) AS daily_rows, coalesce(l.n, 0) AS log_rows,
       CAST(coalesce(l.e, 0) AS DOUBLE) AS log_kwh, coalesce(d.n, 0) > 0 AS in_daily
FROM d FULL OUTER JOIN l ON d.charge_date = l.charge_date
