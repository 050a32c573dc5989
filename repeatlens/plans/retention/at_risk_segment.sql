-- The ranked segment with its reasons.
-- uses: at_risk_customers, churn_reasons
SELECT customer_unique_id, segment_rank, clv_target, repeat_purchase_proba, churn_reason
FROM at_risk_customers JOIN churn_reasons USING (customer_unique_id)
