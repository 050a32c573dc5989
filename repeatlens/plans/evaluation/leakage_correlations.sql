-- Spearman correlation of each candidate input with each target.
-- uses: feature_cells
WITH pairs AS (
    SELECT x.feature, y.feature AS target, x.value AS x, if(x.value IS NULL, NULL, y.value) AS y
    FROM feature_cells x JOIN feature_cells y USING (customer_unique_id)
    WHERE x.feature NOT IN ('repeat_purchase', 'clv_target') AND y.feature IN ('repeat_purchase', 'clv_target')
), ranks AS (
    SELECT feature, target, x,
        rank() OVER (PARTITION BY feature, target ORDER BY x NULLS LAST)
            + (count(*) OVER (PARTITION BY feature, target, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY feature, target ORDER BY y NULLS LAST)
            + (count(*) OVER (PARTITION BY feature, target, y) - 1) / 2 AS y_rank
    FROM pairs
)
SELECT feature, target, count(x) AS n_customers,
    nullif(corr(x_rank, y_rank) FILTER (x IS NOT NULL), 'NaN'::DOUBLE) AS rank_correlation
FROM ranks
GROUP BY feature, target
