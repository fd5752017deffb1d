SELECT feed, file_name, count(*) AS line_count,
       count(*) FILTER (status = 'well_formed') AS well_formed,
       count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'malformed') AS malformed,
       min(line_id) FILTER (status = 'malformed') AS first_malformed
FROM (
    SELECT 'flight_lines' AS feed, file_name, line_id, status FROM {flight_line_classes}
    UNION ALL SELECT 'lookup_lines', file_name, line_id, status FROM {lookup_line_classes}
    UNION ALL SELECT 'place_lines', file_name, line_id, status FROM {place_line_classes}
    UNION ALL SELECT 'social_lines', file_name, line_id, status FROM {social_line_classes}
    UNION ALL SELECT 'player_lines', file_name, line_id, status FROM {player_line_classes}
)
GROUP BY feed, file_name
