WITH links AS (SELECT src, dst FROM {social_edges} WHERE src != dst),
friends AS (FROM links INTERSECT SELECT dst, src FROM links),
shared AS (
    SELECT a.src, b.dst, count(*) AS common_friends
    FROM friends a JOIN friends b ON b.src = a.dst AND b.dst != a.src
    GROUP BY ALL
)
SELECT src AS user_id,
       (row_number() OVER (PARTITION BY src ORDER BY common_friends DESC, dst))::INTEGER AS suggestion_rank,
       dst AS suggested_id, common_friends
FROM shared ANTI JOIN links USING (src, dst)
QUALIFY suggestion_rank <= 10
