-- Means and Kolmogorov-Smirnov distance between customers of the last 90 days and earlier ones.
-- uses: repeat_scores
WITH shares AS (
    SELECT column_name, value, tenure_days <= 90 AS recent,
        count(value) FILTER (tenure_days > 90) OVER up_to
            / nullif(count(value) FILTER (tenure_days > 90) OVER whole, 0) AS baseline_share,
        count(value) FILTER (tenure_days <= 90) OVER up_to
            / nullif(count(value) FILTER (tenure_days <= 90) OVER whole, 0) AS recent_share
    FROM repeat_scores UNPIVOT INCLUDE NULLS (
        value FOR column_name
        IN (avg_order_value, avg_review_score, avg_items_per_order, avg_freight, repeat_purchase_proba)
    )
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY value)
)
SELECT column_name, count(value) FILTER (NOT recent) AS n_baseline, count(value) FILTER (recent) AS n_recent,
    avg(value) FILTER (NOT recent) AS baseline_mean, avg(value) FILTER (recent) AS recent_mean,
    max(abs(baseline_share - recent_share)) AS ks_distance
FROM shares
GROUP BY column_name
