WITH ends AS (SELECT src, dst FROM {social_edges} UNION SELECT dst, src FROM {social_edges}),
near AS (FROM ends WHERE src != dst),
corners AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS user_id
    FROM near a JOIN near b ON b.src = a.dst JOIN near c ON c.src = a.src AND c.dst = b.dst
    WHERE a.src < a.dst AND b.src < b.dst
)
SELECT user_id, neighbours, coalesce(found, 0) AS triangles,
       if(neighbours < 2, 0, triangles / (neighbours * (neighbours - 1) / 2)) AS clustering
FROM (SELECT src AS user_id, count(*) FILTER (src != dst) AS neighbours FROM ends GROUP BY ALL)
LEFT JOIN (SELECT user_id, count(*) AS found FROM corners GROUP BY ALL) USING (user_id)
