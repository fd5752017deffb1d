-- The distinct directed pairs of users, with the number of links behind each.
SELECT first_user_id AS src, second_user_id AS dst, count(*) AS weight
FROM social_links
WHERE first_user_id IS NOT NULL AND second_user_id IS NOT NULL
GROUP BY ALL
