WITH records AS (
    SELECT *, true AS is_new FROM {delivered_lookups}
    UNION BY NAME SELECT 'carriers.csv' AS file_name, code, description AS label, false AS is_new FROM carriers
    UNION BY NAME
    SELECT 'countries.csv' AS file_name, code, country_name AS label, false AS is_new FROM country_codes
    UNION BY NAME
    SELECT 'airports.csv' AS file_name, * RENAME (iata AS code, airport AS label), false AS is_new FROM airports
), editions AS (
    SELECT * EXCLUDE (is_new), bool_or(NOT is_new) AS in_old, bool_or(is_new) AS in_new
    FROM records WHERE code IS NOT NULL GROUP BY ALL
), uses AS (
    SELECT 'carriers.csv' AS file_name, unique_carrier AS code FROM flights
    UNION ALL SELECT 'airports.csv', unnest(list_distinct([origin, dest])) FROM flights
    UNION ALL SELECT 'countries.csv', country_code FROM places
)
SELECT file_name, code,
       CASE WHEN NOT bool_or(in_old) THEN 'added' WHEN NOT bool_or(in_new) THEN 'dropped'
            WHEN bool_and(in_old AND in_new) THEN 'kept' ELSE 'changed' END AS outcome,
       min(label) FILTER (in_old) AS old_name, min(label) FILTER (in_new) AS new_name,
       coalesce(max(n), 0) AS used_by
FROM editions LEFT JOIN (SELECT *, count(*) AS n FROM uses GROUP BY ALL) USING (file_name, code)
GROUP BY file_name, code
