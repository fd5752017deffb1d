-- The well-formed gazetteer lines, typed.
SELECT line_id, try_cast(f[1] AS BIGINT) AS place_id, f[2] AS place_name,
       try_cast(f[5] AS DOUBLE) AS latitude, try_cast(f[6] AS DOUBLE) AS longitude,
       f[9] AS country_code, try_cast(f[17] AS INT) AS dem, try_cast(f[19] AS DATE) AS modified_on
FROM {place_line_classes}
WHERE status = 'well_formed'
