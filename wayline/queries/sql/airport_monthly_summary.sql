SELECT flight_year, flight_month, airport,
       count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals,
       count(*) FILTER (departs AND cancelled <> 0) AS cancellations,
       count(DISTINCT dest) FILTER (departs) AS destinations,
       avg(if(departs, taxi_in, taxi_out)) AS taxi
FROM (
    SELECT *, origin AS airport, true AS departs FROM flights
    UNION ALL
    SELECT *, dest, false FROM flights
)
WHERE airport IS NOT NULL
GROUP BY ALL
