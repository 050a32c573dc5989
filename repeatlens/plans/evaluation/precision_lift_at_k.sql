-- The repeat rate at the top of the ranking.
-- uses: ranked_scores
WITH tops AS (
    SELECT k_percent, count(place) AS n_top, count(*) FILTER (repeat_purchase = 1) AS n_positive,
        avg(repeat_purchase) AS precision, (SELECT avg(repeat_purchase) FROM ranked_scores) AS base_rate
    FROM (VALUES (5), (10), (20)) AS cuts (k_percent) LEFT JOIN ranked_scores ON place <= n * k_percent // 100
    GROUP BY k_percent
)
SELECT *, tops.precision / nullif(base_rate, 0) AS lift FROM tops
