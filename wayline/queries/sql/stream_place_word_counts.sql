SELECT word, count(*) AS count
FROM (
    SELECT unnest(string_split(last(place_name ORDER BY modified_on, line_id), ' ')) AS word
    FROM {delivered_places}
    GROUP BY place_id
)
WHERE word <> ''
GROUP BY word
