SELECT origin, dest, count(*) AS flights,
       quantile_cont(arr_delay::DOUBLE, 0.5) AS median_arr_delay,
       quantile_cont(arr_delay::DOUBLE, 0.95) AS p95_arr_delay,
       quantile_cont(carrier_delay::DOUBLE, 0.95) AS p95_carrier_delay
FROM flights
WHERE origin IS NOT NULL AND dest IS NOT NULL
GROUP BY ALL
