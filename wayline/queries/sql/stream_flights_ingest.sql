SELECT flight_year, flight_month, count(*) AS flights,
       count(*) FILTER (cancelled <> 0) AS cancellations,
       sum(distance)::BIGINT AS total_distance, sum(dep_delay)::BIGINT AS total_dep_delay
FROM {delivered_flights}
GROUP BY ALL
