SELECT (trim(f[4], ' ') = 'male')::INT::DOUBLE AS gender, try_cast(f[5] AS DOUBLE) AS age,
       f[7] AS country,
       try_cast(f[9] AS DOUBLE) AS friend_count, try_cast(f[10] AS DOUBLE) AS lifetime,
       try_cast(f[11] AS DOUBLE) AS game1, try_cast(f[12] AS DOUBLE) AS game2,
       try_cast(f[13] AS DOUBLE) AS game3, try_cast(f[14] AS DOUBLE) AS game4,
       (trim(f[16], ' ') = 'yes')::INT::DOUBLE AS paid_customer
FROM {player_line_classes}
WHERE status = 'well_formed'
