SELECT player_id, paid_customer, 1 / (1 + exp(-(score - 300) / 100)) AS probability,
       (score > 300)::INT::DOUBLE AS prediction
FROM {flagged_players}
WHERE score IS NOT NULL
