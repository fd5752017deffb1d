-- The flights with a route, a number and a possible scheduled departure, in minutes.
SELECT *, strftime(flight_date, '%Y-%m-%d') AS date,
       (flight_date - DATE '1970-01-01') * 1440 + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS departure
FROM {dated_flights}
WHERE flight_date IS NOT NULL AND crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
  AND origin IS NOT NULL AND dest IS NOT NULL AND unique_carrier IS NOT NULL AND flight_num IS NOT NULL
