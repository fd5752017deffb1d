SELECT tail_num, count(*) AS count FROM (SELECT DISTINCT * FROM flights) GROUP BY ALL
