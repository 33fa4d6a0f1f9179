-- Charges that overlap others on the same charger, found by pairing them.
WITH charges AS (SELECT DISTINCT charge_id, charger_id, start_time, end_time FROM metered_charges WHERE charger_id IS NOT NULL AND end_time > start_time)
SELECT a.charge_id, a.charger_id, a.start_time, a.end_time, count(*) AS overlaps
FROM charges a JOIN charges b ON a.charger_id = b.charger_id AND a.charge_id <> b.charge_id AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
