SELECT player_id, country, country_index
FROM players
LEFT JOIN (
    SELECT country, (row_number() OVER (ORDER BY count(*) DESC, country) - 1)::DOUBLE AS country_index
    FROM players WHERE country IS NOT NULL GROUP BY country
) USING (country)
