SELECT player_id,
       [gender, age, friend_count, lifetime, game1, game2, game3, game4, country_index] AS features,
       paid_customer
FROM {indexed_players}
