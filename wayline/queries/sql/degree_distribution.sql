WITH d AS {degrees}
SELECT direction, degree, count(*) AS users,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC) / (SELECT count(*) FROM d)
           AS share_at_least
FROM (SELECT 'out' AS direction, out_degree AS degree FROM d UNION ALL SELECT 'in', in_degree FROM d)
GROUP BY direction, degree
