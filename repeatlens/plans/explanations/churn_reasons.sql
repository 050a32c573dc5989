-- The three strongest factors of each customer.
-- uses: ranked_factors
SELECT customer_unique_id, string_agg(text, '; ' ORDER BY factor_rank) AS churn_reason
FROM ranked_factors
WHERE factor_rank <= 3
GROUP BY customer_unique_id
