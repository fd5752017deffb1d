SELECT origin, count(*) AS points,
       if(points > 1 AND abs(regr_intercept(y, x)) > 1e-9, regr_intercept(y, x), 0) AS intercept,
       if(points > 1 AND abs(regr_slope(y, x)) > 1e-9, regr_slope(y, x), 0) AS slope
FROM (
    SELECT origin, dep_delay AS x, avg(weather_delay) AS y
    FROM flights
    WHERE origin IS NOT NULL AND dep_delay >= 0 AND weather_delay IS NOT NULL
    GROUP BY ALL
)
GROUP BY origin
