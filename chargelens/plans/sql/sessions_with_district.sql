-- Registered daily rows once per registry row of the name, with its second address word.
SELECT d.charge_date, d.station_name, d.charger_type, d.energy_kwh,
       list_filter(regexp_split_to_array(s.address, '[\s\x{3000}]+'), lambda x: x <> '')[2] AS gu
FROM daily_charges d JOIN charge_stations s ON d.station_name = s.station_name
