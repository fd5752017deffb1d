SELECT country, gender::INT AS gender, count(*) AS players,
       count(*) FILTER (paid_customer = 1) AS subscribers, avg(paid_customer) AS subscriber_rate,
       avg(friend_count) AS mean_friend_count, avg(lifetime) AS mean_lifetime
FROM {flagged_players}
GROUP BY 1, 2
