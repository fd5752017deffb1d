-- Every user's connections.
WITH edges AS {social_edges},
sent AS (
    SELECT e.src AS user_id, count(*) AS n, sum(e.weight) AS weight, count(back.src) AS mutual
    FROM edges e LEFT JOIN edges back ON back.src = e.dst AND back.dst = e.src AND back.src <> back.dst
    GROUP BY ALL
),
received AS (SELECT dst AS user_id, count(*) AS n FROM edges GROUP BY ALL)
SELECT user_id, coalesce(sent.n, 0) AS out_degree, coalesce(received.n, 0) AS in_degree,
       coalesce(weight, 0)::BIGINT AS out_weight, coalesce(mutual, 0) AS mutual
FROM sent FULL JOIN received USING (user_id)
