SELECT src AS user_id, count(DISTINCT dst) AS out_degree, count(*) AS out_weight
FROM {delivered_links}
GROUP BY src
