SELECT airport, city, count(*) FILTER (cancelled <> 0) / count(*) AS percentage
FROM flights JOIN (SELECT DISTINCT iata, airport, city FROM airports) ON origin = iata
GROUP BY iata, airport, city
HAVING percentage > 0
ORDER BY percentage DESC, airport DESC NULLS LAST, city DESC NULLS LAST
