-- Daily totals against the log read as energy and as power, half to even at three places.
WITH s AS (SELECT station_name, charge_date, sum(CAST(energy_kwh AS DECIMAL(22,4))) AS s
           FROM daily_charges WHERE station_name IS NOT NULL AND charge_date IS NOT NULL GROUP BY 1, 2),
t AS (SELECT station_name, CAST(start_time AS DATE) AS charge_date, sum(CAST(energy_kwh AS DECIMAL(22,4))) AS e,
             sum(CAST(epoch_us(end_time) - epoch_us(start_time) AS DECIMAL(20,0)) * CAST(energy_kwh AS DECIMAL(22,4))) AS p_us
      FROM charge_logs WHERE station_name IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2),
j AS (SELECT coalesce(s.station_name, t.station_name) AS station_name, coalesce(s.charge_date, t.charge_date) AS charge_date,
             coalesce(s.s, 0) AS s, coalesce(t.e, 0) AS e, CAST(coalesce(t.p_us, 0) AS DECIMAL(38,4)) / 3600000000 AS p
      FROM s FULL OUTER JOIN t ON s.station_name = t.station_name AND s.charge_date = t.charge_date)
SELECT station_name, charge_date, CAST(round_even(s, 3) AS DOUBLE) AS sessions_kwh,
       round_even(CAST(p AS DOUBLE), 3) AS as_power_kwh, CAST(round_even(e, 3) AS DOUBLE) AS as_energy_kwh,
       round_even(CAST(s AS DOUBLE) - CAST(p AS DOUBLE), 3) AS diff_power, CAST(round_even(s - e, 3) AS DOUBLE) AS diff_energy
FROM j
