-- Distinct dates of the daily summaries, NULL included, keyed yyyyMMdd.
SELECT charge_date AS date,
       coalesce(CAST(year(charge_date) * 10000 + month(charge_date) * 100 + day(charge_date) AS BIGINT), -1) AS date_id
FROM (SELECT DISTINCT charge_date FROM daily_charges)
