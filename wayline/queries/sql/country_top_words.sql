SELECT country_code,
       (row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, word))::INT AS word_rank,
       word, count(*) AS count
FROM (SELECT country_code, unnest(string_split(place_name, ' ')) AS word FROM places)
WHERE country_code <> '' AND word <> ''
GROUP BY country_code, word
QUALIFY word_rank <= 10
