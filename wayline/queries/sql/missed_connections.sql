WITH distinct_flights AS (
    SELECT date, crs_dep_time, unique_carrier, flight_num, origin, dest, departure,
           max(departure + crs_elapsed_time) AS arrival,
           max(dep_delay) AS dep_delay, max(arr_delay) AS arr_delay
    FROM {scheduled_flights}
    WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL AND crs_elapsed_time > 0
    GROUP BY ALL
)
SELECT a.dest AS airport, a.unique_carrier, count(*) AS connections,
       count(*) FILTER (b.departure - a.arrival + b.dep_delay - a.arr_delay < 30) AS missed
FROM distinct_flights a JOIN distinct_flights b
    ON b.origin = a.dest AND b.unique_carrier = a.unique_carrier AND b.dest != a.origin
   AND b.departure - a.arrival BETWEEN 45 AND 180
GROUP BY ALL
