SELECT 'unique_carrier' AS column_name, unique_carrier AS code, count(*) AS row_count
FROM flights ANTI JOIN carriers ON unique_carrier = carriers.code GROUP BY 2
UNION ALL
SELECT 'origin', origin, count(*) FROM flights ANTI JOIN airports ON origin = iata GROUP BY 2
UNION ALL
SELECT 'dest', dest, count(*) FROM flights ANTI JOIN airports ON dest = iata GROUP BY 2
UNION ALL
SELECT 'country_code', country_code, count(*)
FROM places ANTI JOIN country_codes ON country_code = code GROUP BY 2
