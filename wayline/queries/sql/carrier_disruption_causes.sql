SELECT unique_carrier, flight_year, flight_month, count(*) AS flights,
       count(*) FILTER (cancellation_code = 'A') AS cancelled_carrier,
       count(*) FILTER (cancellation_code = 'B') AS cancelled_weather,
       count(*) FILTER (cancellation_code = 'C') AS cancelled_nas,
       count(*) FILTER (cancellation_code = 'D') AS cancelled_security,
       coalesce(sum(carrier_delay), 0)::BIGINT AS carrier_minutes,
       coalesce(sum(weather_delay), 0)::BIGINT AS weather_minutes,
       coalesce(sum(nas_delay), 0)::BIGINT AS nas_minutes,
       coalesce(sum(security_delay), 0)::BIGINT AS security_minutes,
       coalesce(sum(late_aircraft_delay), 0)::BIGINT AS late_aircraft_minutes
FROM flights
GROUP BY ALL
