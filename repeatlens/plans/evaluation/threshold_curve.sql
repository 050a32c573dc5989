-- The outcome of using each distinct probability as the threshold.
-- uses: repeat_scores
WITH points AS (
    SELECT row_number() OVER best_first AS point_no, repeat_purchase_proba AS threshold,
        (sum(sum(repeat_purchase)) OVER best_first)::BIGINT AS true_positives,
        (sum(sum(1 - repeat_purchase)) OVER best_first)::BIGINT AS false_positives
    FROM repeat_scores
    GROUP BY repeat_purchase_proba
    WINDOW best_first AS (ORDER BY repeat_purchase_proba DESC)
)
SELECT *, true_positives / (true_positives + false_positives) AS precision,
    true_positives / nullif(max(true_positives) OVER (), 0) AS recall,
    false_positives / nullif(max(false_positives) OVER (), 0) AS false_positive_rate
FROM points
