-- Every flight line with its fields and its status.
SELECT *,
       CASE WHEN line_text = '' OR starts_with(line_text, 'Year,') THEN 'skipped'
            WHEN len(f) = 29 AND list_bool_and(list_transform(f, lambda text, i:
                     i IN (9, 11, 17, 18, 23) OR text IN ('', 'NA')
                     OR regexp_full_match(text, '-?[0-9]{1,9}'))) THEN 'well_formed'
            ELSE 'malformed' END AS status
FROM (SELECT *, string_split(line_text, ',') AS f FROM flight_lines)
