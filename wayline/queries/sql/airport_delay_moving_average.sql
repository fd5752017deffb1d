SELECT DISTINCT origin, flight_date::VARCHAR AS date,
       count(dep_delay) OVER w AS observations, avg(dep_delay) OVER w AS moving_average
FROM {dated_flights}
WHERE flight_date IS NOT NULL AND origin IS NOT NULL
WINDOW w AS (
    PARTITION BY origin ORDER BY flight_date - DATE '2000-01-01'
    RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING
)
