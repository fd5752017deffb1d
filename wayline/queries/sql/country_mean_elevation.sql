SELECT country_code, count(dem) AS measured, avg(dem) AS mean_dem FROM places GROUP BY ALL
