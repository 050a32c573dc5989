-- The first 20 of the segment.
-- uses: at_risk_customers, churn_reasons
SELECT customer_unique_id, segment_rank, clv_target, repeat_purchase_proba, avg_review_score, tenure_days, churn_reason
FROM at_risk_customers JOIN churn_reasons USING (customer_unique_id)
WHERE segment_rank <= 20
