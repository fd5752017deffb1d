SELECT (SELECT min(state_code) FROM airports WHERE iata = origin) AS origin_state,
       (SELECT min(state_code) FROM airports WHERE iata = dest) AS dest_state,
       count(*) AS flights, count(DISTINCT unique_carrier) AS carriers,
       avg(arr_delay) AS mean_arr_delay
FROM flights
WHERE unique_carrier IN (SELECT code FROM carriers)
GROUP BY 1, 2
