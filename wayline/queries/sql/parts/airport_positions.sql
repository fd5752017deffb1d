-- The airport rows with a code and a valid position.
SELECT iata, latitude, longitude
FROM airports
WHERE iata IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
