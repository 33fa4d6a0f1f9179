-- Distinct charger types as stored, NULL included, with a 60-bit MD5 id.
SELECT charger_type,
       CASE WHEN charger_type IS NULL THEN -1 ELSE ('0x' || substr(md5(charger_type), 1, 15))::BIGINT END AS charger_type_id
FROM (SELECT DISTINCT charger_type FROM daily_charges)
