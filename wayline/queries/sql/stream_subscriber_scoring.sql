SELECT player_id, 1 / (1 + exp(-(score - 300) / 100)) AS probability,
       (score > 300)::INT::DOUBLE AS prediction
FROM (
    SELECT f[1] AS player_id,
           arg_max(try_cast(f[9] AS DOUBLE) + 4 * try_cast(f[10] AS DOUBLE), line_id) AS score
    FROM {player_line_classes}
    WHERE status = 'well_formed'
    GROUP BY 1
)
