-- The well-formed flight lines, typed.
SELECT line_id,
       try_cast(v[1] AS INT) AS flight_year,
       try_cast(v[2] AS INT) AS flight_month,
       try_cast(v[3] AS INT) AS day_of_month,
       try_cast(v[4] AS INT) AS day_of_week,
       try_cast(v[5] AS INT) AS dep_time,
       try_cast(v[6] AS INT) AS crs_dep_time,
       try_cast(v[7] AS INT) AS arr_time,
       try_cast(v[8] AS INT) AS crs_arr_time,
       v[9] AS unique_carrier,
       try_cast(v[10] AS INT) AS flight_num,
       v[11] AS tail_num,
       try_cast(v[12] AS INT) AS actual_elapsed_time,
       try_cast(v[13] AS INT) AS crs_elapsed_time,
       try_cast(v[14] AS INT) AS air_time,
       try_cast(v[15] AS INT) AS arr_delay,
       try_cast(v[16] AS INT) AS dep_delay,
       v[17] AS origin,
       v[18] AS dest,
       try_cast(v[19] AS INT) AS distance,
       try_cast(v[20] AS INT) AS taxi_in,
       try_cast(v[21] AS INT) AS taxi_out,
       try_cast(v[22] AS INT) AS cancelled,
       v[23] AS cancellation_code,
       try_cast(v[24] AS INT) AS diverted,
       try_cast(v[25] AS INT) AS carrier_delay,
       try_cast(v[26] AS INT) AS weather_delay,
       try_cast(v[27] AS INT) AS nas_delay,
       try_cast(v[28] AS INT) AS security_delay,
       try_cast(v[29] AS INT) AS late_aircraft_delay
FROM (
    SELECT line_id, list_transform(f, lambda text: nullif(nullif(text, ''), 'NA')) AS v
    FROM {flight_line_classes}
    WHERE status = 'well_formed'
)
