-- Every player line with its fields and its status.
SELECT *,
       CASE WHEN line_text = '' THEN 'skipped'
            WHEN len(f) = 16 AND list_bool_and(list_transform(f, lambda text, i:
                     i NOT IN (5, 9, 10, 11, 12, 13, 14)
                     OR regexp_full_match(text, ' *-?[0-9]{1,9}(\.[0-9]+)? *'))) THEN 'well_formed'
            ELSE 'malformed' END AS status
FROM (SELECT *, string_split(line_text, ',') AS f FROM player_lines)
