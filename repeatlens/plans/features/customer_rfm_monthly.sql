-- Each customer's standing at the end of every month with a purchase.
-- uses: master_orders
WITH snapshots AS (
    SELECT DISTINCT date_trunc('month', order_purchase_timestamp)::TIMESTAMP + INTERVAL 1 MONTH AS snapshot_time
    FROM master_orders
)
SELECT snapshot_time, customer_unique_id,
    date_sub('day', max(order_purchase_timestamp), snapshot_time) AS recency_days,
    count(DISTINCT order_id) AS frequency,
    coalesce(sum(payment_value), 0)::DOUBLE AS monetary,
    date_sub('day', min(order_purchase_timestamp), snapshot_time) AS tenure_days
FROM snapshots JOIN master_orders ON order_purchase_timestamp < snapshot_time
WHERE customer_unique_id IS NOT NULL
GROUP BY snapshot_time, customer_unique_id
