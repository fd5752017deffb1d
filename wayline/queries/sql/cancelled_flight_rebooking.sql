WITH distinct_flights AS (
    SELECT date, crs_dep_time, unique_carrier, flight_num, origin, dest, departure,
           bool_or(cancelled != 0) AS is_cancelled
    FROM {scheduled_flights} WHERE cancelled IS NOT NULL GROUP BY ALL
)
SELECT c.date, c.crs_dep_time, c.unique_carrier, c.flight_num, c.origin, c.dest,
       n.unique_carrier AS next_carrier, n.flight_num AS next_flight_num,
       n.departure - c.departure AS wait_minutes
FROM (FROM distinct_flights WHERE is_cancelled) c
LEFT JOIN (FROM distinct_flights WHERE NOT is_cancelled) n
    ON n.origin = c.origin AND n.dest = c.dest AND n.departure > c.departure
QUALIFY row_number() OVER (PARTITION BY c ORDER BY n.departure, n.unique_carrier, n.flight_num) = 1
