-- One answer per distinct customer request.
-- uses: scored_customers
SELECT request_id, customer_unique_id, frequency IS NOT NULL AS found, clv_target AS clv_prediction,
    repeat_purchase_proba AS repeat_purchase_probability, avg_review_score, tenure_days::DOUBLE AS tenure_days,
    churn_reason
FROM (SELECT DISTINCT * FROM lookup_requests WHERE route = 'customer')
LEFT JOIN scored_customers USING (customer_unique_id)
