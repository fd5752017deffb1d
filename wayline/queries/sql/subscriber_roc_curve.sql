SELECT threshold, true_pos, false_pos,
       true_pos / nullif(max(true_pos) OVER (), 0) AS tpr,
       false_pos / nullif(max(false_pos) OVER (), 0) AS fpr,
       true_pos / (true_pos + false_pos) AS "precision"
FROM (
    SELECT DISTINCT score AS threshold,
           (sum(paid_customer) OVER (ORDER BY score DESC))::BIGINT AS true_pos,
           (sum(1 - paid_customer) OVER (ORDER BY score DESC))::BIGINT AS false_pos
    FROM {flagged_players}
    WHERE score IS NOT NULL
)
