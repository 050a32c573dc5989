-- Actual and predicted value of the first ten customers.
-- uses: predict_clv
SELECT customer_unique_id, clv_target AS actual_clv, predicted_clv FROM predict_clv ORDER BY customer_unique_id LIMIT 10
