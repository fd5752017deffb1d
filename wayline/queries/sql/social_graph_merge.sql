SELECT src, dst, coalesce(e.weight, 0) AS old_weight, coalesce(e.weight, 0) + coalesce(n, 0) AS weight
FROM {social_edges} e
FULL JOIN (SELECT src, dst, count(*) AS n FROM {delivered_links} GROUP BY ALL) USING (src, dst)
