SELECT origin, dest, unique_carrier,
       (SELECT min(description) FROM carriers WHERE code = unique_carrier) AS description,
       num, num / sum(num) OVER (PARTITION BY origin, dest) AS share,
       (rank() OVER (PARTITION BY origin, dest ORDER BY num DESC))::INT AS carrier_rank
FROM (
    SELECT origin, dest, unique_carrier, count(*) AS num
    FROM flights
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND unique_carrier IS NOT NULL
    GROUP BY ALL
)
