-- Ten kilometres are under 0.1 degrees of latitude everywhere.
SELECT iata, count(DISTINCT place_id) FILTER (km <= 10) AS hotels,
       (SELECT count(*) FROM flights WHERE dest = iata) AS arrivals
FROM (
    SELECT a.iata, h.place_id,
           12742 * asin(least(1, sqrt(
               sin(radians(h.latitude - a.latitude) / 2) ** 2 + cos(radians(h.latitude))
               * cos(radians(a.latitude)) * sin(radians(h.longitude - a.longitude) / 2) ** 2))) AS km
    FROM {airport_positions} a
    LEFT JOIN {hotels} h ON h.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
)
GROUP BY iata
