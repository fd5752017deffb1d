SELECT feature, count(player_id) - count(v) AS missing, min(v) AS min_value, max(v) AS max_value,
       avg(v) AS mean_value, quantile_cont(v::DOUBLE, 0.5) AS median_value, stddev_samp(v) AS std_dev,
       nullif(corr(v, paid_customer), 'NaN'::DOUBLE) AS label_corr
FROM (
    SELECT feature, player_id, paid_customer,
           [age, friend_count, lifetime, game1, game2, game3, game4][i] AS v
    FROM (
        VALUES (1, 'age'), (2, 'friend_count'), (3, 'lifetime'),
               (4, 'game1'), (5, 'game2'), (6, 'game3'), (7, 'game4')
    ) AS features (i, feature)
    LEFT JOIN {flagged_players} ON true
)
GROUP BY feature
