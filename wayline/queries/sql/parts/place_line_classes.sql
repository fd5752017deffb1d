-- Every gazetteer line with its fields and its status.
SELECT *,
       CASE WHEN line_text = '' THEN 'skipped'
            WHEN len(f) = 19
                 AND regexp_full_match(f[1], '[0-9]{1,18}')
                 AND regexp_full_match(f[5], '-?[0-9]{1,9}(\.[0-9]+)?')
                 AND regexp_full_match(f[6], '-?[0-9]{1,9}(\.[0-9]+)?')
                 AND regexp_full_match(f[17], '-?[0-9]{1,9}')
                 AND regexp_full_match(f[19], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_cast(f[19] AS DATE) >= DATE '0001-01-01' THEN 'well_formed'
            ELSE 'malformed' END AS status
FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM place_lines)
