SELECT description, num
FROM carriers
JOIN (
    SELECT unique_carrier AS code, count(*) AS num
    FROM flights WHERE origin = 'LAS' AND dest = 'JFK' GROUP BY ALL
) USING (code)
ORDER BY num DESC, description NULLS FIRST
