-- Type, non-NULL count and row count of every input column.
SELECT 'charge_stations' AS table_name, column_name, dtype, non_null, (SELECT count(*) FROM charge_stations) AS row_count
FROM (VALUES ('station_name','string',(SELECT count(station_name) FROM charge_stations)),
             ('address','string',(SELECT count(address) FROM charge_stations)),
             ('latitude','double',(SELECT count(latitude) FROM charge_stations)),
             ('longitude','double',(SELECT count(longitude) FROM charge_stations)),
             ('capacity_kw','double',(SELECT count(capacity_kw) FROM charge_stations)),
             ('total_chargers','int',(SELECT count(total_chargers) FROM charge_stations)),
             ('slow_chargers','int',(SELECT count(slow_chargers) FROM charge_stations)),
             ('fast_chargers','int',(SELECT count(fast_chargers) FROM charge_stations)),
             ('outlet_chargers','int',(SELECT count(outlet_chargers) FROM charge_stations))) v(column_name, dtype, non_null)
UNION ALL
SELECT 'daily_charges', column_name, dtype, non_null, (SELECT count(*) FROM daily_charges)
FROM (VALUES ('charge_date','date',(SELECT count(charge_date) FROM daily_charges)),
             ('station_name','string',(SELECT count(station_name) FROM daily_charges)),
             ('charger_type','string',(SELECT count(charger_type) FROM daily_charges)),
             ('energy_kwh','double',(SELECT count(energy_kwh) FROM daily_charges))) v(column_name, dtype, non_null)
UNION ALL
SELECT 'charge_logs', column_name, dtype, non_null, (SELECT count(*) FROM charge_logs)
FROM (VALUES ('station_name','string',(SELECT count(station_name) FROM charge_logs)),
             ('start_time','timestamp_ntz',(SELECT count(start_time) FROM charge_logs)),
             ('end_time','timestamp_ntz',(SELECT count(end_time) FROM charge_logs)),
             ('energy_kwh','double',(SELECT count(energy_kwh) FROM charge_logs))) v(column_name, dtype, non_null)
