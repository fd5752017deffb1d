WITH latest AS (
    SELECT * EXCLUDE (line_id),
           (flight_year, flight_month, day_of_month, unique_carrier, flight_num, origin) AS flight
    FROM {delivered_flights}
    QUALIFY line_id = max(line_id) OVER (PARTITION BY flight)
),
held AS (
    SELECT *, (flight_year, flight_month, day_of_month, unique_carrier, flight_num, origin) AS flight
    FROM flights
)
SELECT * EXCLUDE (flight), 'kept' AS outcome FROM held ANTI JOIN latest USING (flight)
UNION ALL
SELECT * EXCLUDE (flight), 'updated' FROM latest SEMI JOIN held USING (flight)
UNION ALL
SELECT * EXCLUDE (flight), 'inserted' FROM latest ANTI JOIN held USING (flight)
