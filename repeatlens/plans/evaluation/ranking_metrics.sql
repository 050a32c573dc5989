-- ROC AUC from the positives' mean ranks, and average precision as the mean precision at each positive.
-- uses: threshold_curve
WITH ranked AS (
    SELECT repeat_purchase AS label, threshold_curve.precision AS precision_here,
        rank() OVER (ORDER BY threshold) + (count(*) OVER (PARTITION BY threshold) - 1) / 2 AS mean_rank
    FROM repeat_scores JOIN threshold_curve ON threshold = repeat_purchase_proba
)
SELECT count(*) AS n_customers, count(*) FILTER (label = 1) AS n_positive,
    (avg(mean_rank) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n_customers - n_positive, 0) AS roc_auc,
    avg(precision_here) FILTER (label = 1) AS average_precision
FROM ranked
