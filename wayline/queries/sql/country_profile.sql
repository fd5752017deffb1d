SELECT country_code,
       (SELECT coalesce(min(country_name), '') FROM country_codes WHERE code = country_code)
           AS country_name,
       count(*) AS places,
       count(DISTINCT (place_name, latitude, longitude))
           FILTER (regexp_matches(place_name, '[hH][oO][tT][eE][lL]')) AS hotels,
       quantile_cont(dem::DOUBLE, 0.5) AS median_dem, max(dem) AS max_dem,
       first(place_id ORDER BY dem DESC, place_id) FILTER (dem IS NOT NULL) AS highest_place_id
FROM places
GROUP BY country_code
