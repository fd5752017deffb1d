SELECT unique_carrier, origin, dest, count(*) AS flights
FROM flights
ANTI JOIN (FROM {delivered_flights} WHERE flight_year = 2025) USING (unique_carrier, origin, dest)
WHERE flight_year < 2025 AND unique_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY ALL
