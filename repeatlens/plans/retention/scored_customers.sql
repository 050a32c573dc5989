-- The features with probability and reason.
-- uses: repeat_scores, churn_reasons
SELECT * FROM repeat_scores JOIN churn_reasons USING (customer_unique_id)
