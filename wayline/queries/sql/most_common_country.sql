SELECT country_code,
       (SELECT coalesce(min(country_name), '') FROM country_codes WHERE code = country_code)
           AS country_name,
       n AS places
FROM (
    SELECT coalesce(country_code, '') AS country_code, count(*) AS n
    FROM places GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
)
