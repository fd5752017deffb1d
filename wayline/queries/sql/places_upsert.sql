SELECT * EXCLUDE (line_id),
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN place_id IN (SELECT place_id FROM places) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (
    SELECT * FROM {delivered_places}
    UNION ALL
    SELECT NULL, place_id, place_name, latitude, longitude, country_code, dem, modified_on FROM places
)
QUALIFY row_number() OVER (
    PARTITION BY place_id ORDER BY modified_on DESC NULLS LAST, line_id DESC NULLS LAST
) = 1
