-- The flights with their date, null where it is not a real one.
SELECT *,
       CASE WHEN flight_year BETWEEN 1 AND 9999 AND flight_month BETWEEN 1 AND 12
                 AND day_of_month BETWEEN 1 AND 31
            THEN try_cast(printf('%04d-%02d-%02d', flight_year, flight_month, day_of_month) AS DATE)
       END AS flight_date
FROM flights
