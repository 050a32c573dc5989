-- The first five customers by id.
-- uses: customer_features
SELECT * FROM customer_features ORDER BY customer_unique_id LIMIT 5
