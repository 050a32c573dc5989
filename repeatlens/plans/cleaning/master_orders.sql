-- Delivered orders, once per matching customer row and review row.
-- uses: clean_orders, reconcile_order_totals, impute_review_scores
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
    order_delivered_customer_date, order_estimated_delivery_date, customer_unique_id, customer_zip_code_prefix,
    customer_city, customer_state, total_item_value, total_freight, n_items, payment_value, review_score
FROM clean_orders
LEFT JOIN raw_customers USING (customer_id)
LEFT JOIN reconcile_order_totals USING (order_id)
LEFT JOIN impute_review_scores USING (order_id)
WHERE order_status = 'delivered'
