WITH p AS {delivered_places},
top_word AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(string_split(place_name, ' ')) AS word FROM p)
    WHERE word <> '' GROUP BY word ORDER BY n DESC, word LIMIT 1
),
top_code AS (SELECT country_code FROM p GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT (SELECT count(*) FROM p) AS places,
       (SELECT count(*) FROM {place_line_classes} WHERE status = 'malformed') AS rejected,
       (SELECT count(*) FROM p WHERE country_code = 'FI') AS fi_places,
       (SELECT avg(dem) FROM p WHERE country_code = 'FI') AS fi_mean_dem,
       (SELECT word FROM top_word) AS top_word,
       (SELECT n FROM top_word) AS top_word_count,
       (SELECT coalesce(min(label), '') FROM {delivered_lookups} JOIN top_code ON code = country_code
        WHERE file_name = 'countries.csv') AS top_country,
       (WITH places AS (FROM p)
        SELECT count(*) FROM {hotels}
        WHERE 12742 * asin(least(1, sqrt(
            sin(radians(latitude - 37.80626) / 2) ** 2 + cos(radians(latitude))
            * cos(radians(37.80626)) * sin(radians(longitude + 122.41628) / 2) ** 2))) <= 10) AS hotels
