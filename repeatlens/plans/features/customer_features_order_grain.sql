-- The features when the reviews of an order are averaged before the join.
-- uses: customer_features
WITH customers AS (
    SELECT customer_unique_id,
        coalesce(sum(payment_value), 0) AS spend,
        sum(payment_value)::DOUBLE / count(payment_value) AS mean_payment,
        avg(order_score) AS mean_review,
        sum(n_items)::DOUBLE / count(n_items) AS mean_items,
        sum(total_freight)::DOUBLE / count(total_freight) AS mean_freight
    FROM clean_orders
    LEFT JOIN raw_customers USING (customer_id)
    LEFT JOIN reconcile_order_totals USING (order_id)
    LEFT JOIN (SELECT order_id, avg(review_score) AS order_score FROM impute_review_scores GROUP BY 1) USING (order_id)
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT customer_unique_id, recency_days, frequency, spend::DOUBLE AS monetary,
    coalesce(mean_payment, 0) AS avg_order_value,
    coalesce(mean_review, (SELECT median(mean_review) FROM customers)) AS avg_review_score,
    first_purchase, last_purchase, tenure_days, mean_items AS avg_items_per_order, mean_freight AS avg_freight,
    repeat_purchase, spend::DOUBLE AS clv_target,
    (customer_features.monetary::DECIMAL(28, 2) - spend)::DECIMAL(28, 2) AS overstated_spend
FROM customers JOIN customer_features USING (customer_unique_id)
