-- The features and targets of every known customer.
-- uses: master_orders
WITH customers AS (
    SELECT customer_unique_id,
        (SELECT max(order_purchase_timestamp) + INTERVAL 24 HOURS FROM master_orders) AS snapshot_time,
        count(DISTINCT order_id) AS frequency,
        coalesce(sum(payment_value), 0)::DOUBLE AS monetary,
        sum(payment_value)::DOUBLE / count(payment_value) AS mean_payment,
        avg(review_score) AS mean_review,
        min(order_purchase_timestamp) AS first_purchase,
        max(order_purchase_timestamp) AS last_purchase,
        sum(n_items)::DOUBLE / count(n_items) AS avg_items_per_order,
        sum(total_freight)::DOUBLE / count(total_freight) AS avg_freight
    FROM master_orders
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT customer_unique_id, date_sub('day', last_purchase, snapshot_time) AS recency_days, frequency, monetary,
    coalesce(mean_payment, 0) AS avg_order_value,
    coalesce(mean_review, (SELECT median(mean_review) FROM customers)) AS avg_review_score,
    first_purchase, last_purchase, date_sub('day', first_purchase, snapshot_time) AS tenure_days,
    avg_items_per_order, avg_freight, (frequency > 1)::INT AS repeat_purchase, monetary AS clv_target
FROM customers
