-- Every line of the link dumps with its status.
SELECT *,
       CASE WHEN NOT contains(line_text, '|') OR contains(line_text, '_') THEN 'skipped'
            WHEN regexp_full_match(line_text, '[ \t]*[0-9]{1,18}[ \t]*\|[ \t]*[0-9]{1,18}[ \t]*')
                 THEN 'well_formed'
            ELSE 'malformed' END AS status
FROM social_lines
