-- Every registry row with its second address word.
SELECT station_name, address,
       list_filter(regexp_split_to_array(address, '[\s\x{3000}]+'), lambda x: x <> '')[2] AS gu FROM charge_stations
