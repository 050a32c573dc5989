-- The customers in the top quarter by spend and in the bottom 30 percent by probability, ranked by spend.
-- uses: repeat_scores
SELECT *, row_number() OVER (ORDER BY clv_target DESC, customer_unique_id) AS segment_rank
FROM repeat_scores
WHERE clv_target >= (SELECT quantile_cont(clv_target, 0.75) FROM repeat_scores)
    AND repeat_purchase_proba <= (SELECT quantile_cont(repeat_purchase_proba, 0.3) FROM repeat_scores)
