-- The stored regressor's output and predicted spend.
-- uses: reached_leaves
SELECT customer_unique_id, clv_target, sum(leaf_value) AS predicted_log,
    greatest(exp(sum(leaf_value)) - 1, 0) AS predicted_clv
FROM customer_features JOIN reached_leaves USING (customer_unique_id)
WHERE model_name = 'clv'
GROUP BY customer_unique_id, clv_target
