-- The well-formed lines of the link dumps, typed.
SELECT try_cast(regexp_extract_all(line_text, '[0-9]+')[1] AS BIGINT) AS src,
       try_cast(regexp_extract_all(line_text, '[0-9]+')[2] AS BIGINT) AS dst
FROM {social_line_classes}
WHERE status = 'well_formed'
