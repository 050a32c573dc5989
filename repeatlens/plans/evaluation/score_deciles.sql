-- Each tenth of the ranking.
-- uses: ranked_scores
WITH deciles AS (
    SELECT (1 + 10 * (place - 1) // n)::INT AS decile, count(*) AS n_customers,
        sum(repeat_purchase)::BIGINT AS n_positive, avg(repeat_purchase_proba) AS mean_proba,
        avg(repeat_purchase) AS repeat_rate, sum(clv_target) AS total_spend
    FROM ranked_scores
    GROUP BY decile
)
SELECT *, sum(n_positive) OVER (ORDER BY decile) / nullif(sum(n_positive) OVER (), 0) AS cumulative_recall FROM deciles
