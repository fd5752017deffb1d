SELECT origin, (SELECT min(airport) FROM airports WHERE iata = origin) AS airport,
       count(*) AS flights, count(*) FILTER (cancelled <> 0) AS cancellations,
       cancellations / count(*) AS percentage
FROM flights
WHERE origin IN (SELECT iata FROM airports)
GROUP BY origin
