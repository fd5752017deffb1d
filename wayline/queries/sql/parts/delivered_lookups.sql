-- The well-formed lookup lines under common columns.
SELECT file_name,
       if(file_name = 'countries.csv', f[2], f[1]) AS code,
       if(file_name = 'countries.csv', f[1], f[2]) AS label,
       f[3] AS city, f[4] AS state_code, f[5] AS country,
       try_cast(f[6] AS DOUBLE) AS latitude, try_cast(f[7] AS DOUBLE) AS longitude
FROM {lookup_line_classes}
WHERE status = 'well_formed'
