-- The players with their gender flag, label and scorecard score.
SELECT * REPLACE (coalesce(trim(gender, ' ') = 'male', false)::INT::DOUBLE AS gender),
       coalesce(trim(paid_subscriber, ' ') = 'yes', false)::INT::DOUBLE AS paid_customer,
       friend_count + 4 * lifetime::BIGINT AS score
FROM players
