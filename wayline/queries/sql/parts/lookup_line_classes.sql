-- Every lookup line with its unquoted fields and its status.
SELECT *,
       CASE WHEN line_text = '' OR width IS NULL
                 OR line_id = min(line_id) OVER (PARTITION BY file_name) THEN 'skipped'
            WHEN array_to_string(raw, '') = line_text || ',' AND len(f) = width
                 AND list_bool_and(list_transform(f, lambda text, i: i < 6 OR text IS NULL
                     OR regexp_full_match(text, '-?[0-9]{1,9}(\.[0-9]+)?'))) THEN 'well_formed'
            ELSE 'malformed' END AS status
FROM (
    SELECT *,
           CASE WHEN file_name IN ('carriers.csv', 'countries.csv') THEN 2
                WHEN file_name = 'airports.csv' THEN 7 END AS width,
           list_transform(raw, lambda text: nullif(
               CASE WHEN starts_with(text, '"') THEN replace(text[2:-3], '""', '"')
                    ELSE rtrim(text, ',') END, '')) AS f
    FROM (
        SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),') AS raw
        FROM lookup_lines
    )
)
