-- Ten kilometres are under 0.1 degrees of latitude everywhere.
SELECT place_id, count(*) FILTER (km <= 10) AS hotels, min(km) FILTER (km <= 10) AS nearest_km
FROM (
    SELECT t.place_id,
           12742 * asin(least(1, sqrt(
               sin(radians(h.latitude - t.latitude) / 2) ** 2 + cos(radians(h.latitude))
               * cos(radians(t.latitude)) * sin(radians(h.longitude - t.longitude) / 2) ** 2))) AS km
    FROM places t
    LEFT JOIN {hotels} h ON h.latitude BETWEEN t.latitude - 0.1 AND t.latitude + 0.1
    WHERE t.feature_class = 'P'
      AND t.latitude BETWEEN -90 AND 90 AND t.longitude BETWEEN -180 AND 180
)
GROUP BY place_id
