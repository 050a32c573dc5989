-- The features with the stored classifier's probability.
-- uses: reached_leaves
SELECT * FROM customer_features JOIN (
    SELECT customer_unique_id, 1 / (1 + exp(-sum(leaf_value))) AS repeat_purchase_proba
    FROM reached_leaves
    WHERE model_name = 'repeat'
    GROUP BY customer_unique_id
) USING (customer_unique_id)
