SELECT place_id, iata, if(iata IS NULL, NULL, km) AS distance_km
FROM (
    SELECT h.place_id, a.iata,
           12742 * asin(least(1, sqrt(
               sin(radians(h.latitude - a.latitude) / 2) ** 2 + cos(radians(h.latitude))
               * cos(radians(a.latitude)) * sin(radians(h.longitude - a.longitude) / 2) ** 2))) AS km
    FROM {hotels} h
    LEFT JOIN (FROM {airport_positions} WHERE iata IN (SELECT origin FROM flights)) a ON true
)
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY round(km, 9), iata) = 1
