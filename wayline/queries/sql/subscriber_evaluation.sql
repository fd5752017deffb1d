-- The areas follow from the mean ranks of the subscribers (Mann-Whitney).
WITH ranked AS (
    SELECT paid_customer = 1 AS pays, score > 300 AS predicted,
           rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS by_score,
           rank() OVER (ORDER BY score > 300) + (count(*) OVER (PARTITION BY score > 300) - 1) / 2
               AS by_prediction
    FROM {flagged_players}
    WHERE score IS NOT NULL
)
SELECT count(*) FILTER (pays AND predicted) AS true_pos,
       count(*) FILTER (NOT pays AND predicted) AS false_pos,
       count(*) FILTER (NOT pays AND NOT predicted) AS true_neg,
       count(*) FILTER (pays AND NOT predicted) AS false_neg,
       avg((pays = predicted)::INT) AS accuracy,
       (avg(by_score) FILTER (pays) - (true_pos + false_neg + 1) / 2)
           / nullif(false_pos + true_neg, 0) AS auc,
       (avg(by_prediction) FILTER (pays) - (true_pos + false_neg + 1) / 2)
           / nullif(false_pos + true_neg, 0) AS prediction_auc
FROM ranked
