SELECT unique_carrier,
       (SELECT min(description) FROM carriers WHERE code = unique_carrier) AS description,
       count(*) AS flights, count(DISTINCT nullif(tail_num, '')) AS aircraft,
       count(*) FILTER (cancelled <> 0) / count(*) AS cancelled_share,
       quantile_cont(distance::DOUBLE, 0.5) AS median_distance,
       quantile_cont(carrier_delay::DOUBLE, 0.95) AS p95_carrier_delay,
       max(weather_delay) AS max_weather_delay
FROM flights
WHERE unique_carrier IS NOT NULL
GROUP BY unique_carrier
