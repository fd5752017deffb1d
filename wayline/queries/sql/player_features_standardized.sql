SELECT player_id,
       coalesce((gender - avg(gender) OVER ())
           / nullif(stddev_samp(gender) OVER (), 0), 0) AS gender,
       coalesce((age - avg(age) OVER ())
           / nullif(stddev_samp(age) OVER (), 0), 0) AS age,
       coalesce((friend_count - avg(friend_count) OVER ())
           / nullif(stddev_samp(friend_count) OVER (), 0), 0) AS friend_count,
       coalesce((lifetime - avg(lifetime) OVER ())
           / nullif(stddev_samp(lifetime) OVER (), 0), 0) AS lifetime,
       coalesce((game1 - avg(game1) OVER ())
           / nullif(stddev_samp(game1) OVER (), 0), 0) AS game1,
       coalesce((game2 - avg(game2) OVER ())
           / nullif(stddev_samp(game2) OVER (), 0), 0) AS game2,
       coalesce((game3 - avg(game3) OVER ())
           / nullif(stddev_samp(game3) OVER (), 0), 0) AS game3,
       coalesce((game4 - avg(game4) OVER ())
           / nullif(stddev_samp(game4) OVER (), 0), 0) AS game4,
       coalesce((country_index - avg(country_index) OVER ())
           / nullif(stddev_samp(country_index) OVER (), 0), 0) AS country_index
FROM {indexed_players}
