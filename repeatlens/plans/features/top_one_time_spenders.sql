-- The 20 highest-spending one-time buyers.
-- uses: customer_features
SELECT customer_unique_id, (row_number() OVER (ORDER BY clv_target DESC, customer_unique_id))::INT AS spend_rank,
    clv_target, recency_days, avg_review_score
FROM customer_features
WHERE repeat_purchase = 0
QUALIFY spend_rank <= 20
