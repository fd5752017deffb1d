SELECT *, (rank() OVER (PARTITION BY origin ORDER BY weather_delay DESC))::INT AS delay_rank
FROM (
    SELECT DISTINCT origin, flight_year, flight_month, day_of_month, unique_carrier, flight_num,
           weather_delay
    FROM flights
    WHERE origin IS NOT NULL AND flight_month <= 3 AND weather_delay > 0
)
QUALIFY delay_rank <= 3
