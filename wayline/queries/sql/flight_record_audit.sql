SELECT 'bad_date' AS rule_name, count(*) AS violations FROM {dated_flights} WHERE flight_date IS NULL
UNION ALL
SELECT 'bad_clock', count(*) FROM flights
WHERE list_bool_or(list_transform([dep_time, crs_dep_time, arr_time, crs_arr_time],
                                  lambda t: t < 0 OR t > 2400 OR t % 100 > 59))
UNION ALL
SELECT 'missing_tail', count(*) FROM flights WHERE coalesce(tail_num, '') = ''
UNION ALL
SELECT 'elapsed_mismatch', count(*) FROM flights
WHERE taxi_out::BIGINT + air_time + taxi_in <> actual_elapsed_time
UNION ALL
SELECT 'cause_mismatch', count(*) FROM flights
WHERE carrier_delay::BIGINT + weather_delay + nas_delay + security_delay + late_aircraft_delay
      <> arr_delay
UNION ALL
SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flights)) FROM flights
