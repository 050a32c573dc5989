-- The segment under 15 pairs of percentiles.
-- uses: repeat_scores
WITH cuts AS (
    SELECT quantile_cont(clv_target, [0.5, 0.75, 0.9]) AS spends,
        quantile_cont(repeat_purchase_proba, [0.1, 0.2, 0.3, 0.4, 0.5]) AS probabilities
    FROM repeat_scores
), pairs AS (
    SELECT value_percent, unnest([10, 20, 30, 40, 50]) AS proba_percent, clv_threshold,
        unnest(probabilities) AS proba_threshold
    FROM (SELECT unnest([50, 75, 90]) AS value_percent, unnest(spends) AS clv_threshold, probabilities FROM cuts)
)
SELECT pairs.*, count(clv_target) AS n_at_risk, coalesce(sum(clv_target), 0) AS total_spend
FROM pairs LEFT JOIN repeat_scores ON clv_target >= clv_threshold AND repeat_purchase_proba <= proba_threshold
GROUP BY ALL
