SELECT word, count(*) AS count
FROM (
    SELECT unnest(string_split(rtrim(place_name, ' '), ' ')) AS word
    FROM places WHERE NOT regexp_full_match(place_name, ' +')
)
GROUP BY word
ORDER BY 2 DESC, word
