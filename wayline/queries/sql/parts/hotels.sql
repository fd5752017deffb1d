-- The distinct hotels with a valid position. Parquet statistics leave NaN out, and DuckDB drops a
-- range check that they seem to settle, so NaN needs a check of its own.
SELECT min(place_id) AS place_id, place_name, latitude, longitude, count(*) AS entries
FROM places
WHERE regexp_matches(place_name, '[hH][oO][tT][eE][lL]')
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND NOT isnan(latitude + longitude)
GROUP BY place_name, latitude, longitude
