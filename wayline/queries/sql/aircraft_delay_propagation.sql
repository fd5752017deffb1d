SELECT 15 * floor(inbound / 15)::BIGINT AS inbound_band, count(*) AS pairs,
       avg(outbound) AS mean_next_dep_delay
FROM (
    SELECT max(arr_delay) AS inbound,
           lead(max(dep_delay)) OVER (
               PARTITION BY tail_num, flight_year, flight_month, day_of_month ORDER BY crs_dep_time
           ) AS outbound
    FROM flights
    WHERE cancelled = 0 AND tail_num <> '' AND flight_year IS NOT NULL AND flight_month IS NOT NULL
      AND day_of_month IS NOT NULL AND crs_dep_time IS NOT NULL
    GROUP BY tail_num, flight_year, flight_month, day_of_month, crs_dep_time
)
WHERE inbound IS NOT NULL AND outbound IS NOT NULL
GROUP BY ALL
