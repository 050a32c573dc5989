-- The features over all orders, and where each customer's orders lie relative to 30 days before the snapshot.
-- uses: customer_features
WITH cutoff AS (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY - INTERVAL 30 DAYS FROM master_orders)
SELECT *, CASE
    WHEN first_purchase >= (FROM cutoff) THEN 'inserted'
    WHEN last_purchase >= (FROM cutoff) THEN 'updated'
    ELSE 'carried'
END AS merge_action
FROM customer_features
