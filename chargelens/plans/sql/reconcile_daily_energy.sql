-- Summary energy minus logged energy per station and start date, half to even at four places.
WITH s AS (SELECT station_name, charge_date, sum(CAST(energy_kwh AS DECIMAL(22,4))) AS s
           FROM daily_charges WHERE station_name IS NOT NULL AND charge_date IS NOT NULL GROUP BY 1, 2),
t AS (SELECT station_name, CAST(start_time AS DATE) AS charge_date, sum(CAST(energy_kwh AS DECIMAL(22,4))) AS t
      FROM charge_logs WHERE station_name IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(s.station_name, t.station_name) AS station_name, coalesce(s.charge_date, t.charge_date) AS charge_date,
       CAST(round_even(coalesce(s.s, 0), 4) AS DOUBLE) AS sessions_kwh,
       CAST(round_even(coalesce(t.t, 0), 4) AS DOUBLE) AS times_kwh,
       CAST(round_even(coalesce(s.s, 0) - coalesce(t.t, 0), 4) AS DOUBLE) AS diff
FROM s FULL OUTER JOIN t ON s.station_name = t.station_name AND s.charge_date = t.charge_date
