-- The first 20 of the segment, rounded.
-- uses: at_risk_customers
SELECT customer_unique_id, segment_rank, round_even(clv_target * 100, 0) / 100 AS clv,
    round_even((100 * repeat_purchase_proba) * 10, 0) / 10 AS repeat_probability_pct, avg_review_score, tenure_days
FROM at_risk_customers
WHERE segment_rank <= 20
