-- The players who have all model inputs, with the number of their country.
SELECT *, (dense_rank() OVER (ORDER BY compatriots DESC, country) - 1)::DOUBLE AS country_index
FROM (
    SELECT *, count(*) OVER (PARTITION BY country) AS compatriots
    FROM {flagged_players}
    WHERE country IS NOT NULL AND age IS NOT NULL AND score IS NOT NULL
      AND game1 IS NOT NULL AND game2 IS NOT NULL AND game3 IS NOT NULL AND game4 IS NOT NULL
)
