-- Daily (date, station, type) triples with two or more rows.
SELECT charge_date, station_name, charger_type, count(*) AS row_count,
       CAST(coalesce(sum(CAST(energy_kwh AS DECIMAL(22,4))), 0) AS DOUBLE) AS energy_kwh
FROM daily_charges WHERE charge_date IS NOT NULL AND station_name IS NOT NULL AND charger_type IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
