-- Delivered items and their buyers by category, overall and within the segment.
-- uses: at_risk_customers
WITH buyers AS (
    SELECT DISTINCT order_id, customer_unique_id, segment_rank IS NOT NULL AS at_risk
    FROM master_orders LEFT JOIN at_risk_customers USING (customer_unique_id)
), items AS (
    SELECT order_id, price,
        coalesce((SELECT min(product_category_name) FROM raw_products p WHERE p.product_id = i.product_id), 'unknown')
            AS category
    FROM (SELECT DISTINCT * FROM raw_order_items) AS i
    WHERE order_id IN (SELECT order_id FROM buyers)
), amounts AS (
    SELECT category, count(*) AS n_items, coalesce(sum(price), 0)::DECIMAL(28, 2) AS item_value,
        coalesce(sum(price) FILTER (order_id IN (SELECT order_id FROM buyers WHERE at_risk)), 0)::DECIMAL(28, 2)
            AS at_risk_item_value
    FROM items
    GROUP BY category
), people AS (
    SELECT category, count(DISTINCT customer_unique_id) AS n_customers,
        count(DISTINCT customer_unique_id) FILTER (at_risk) AS n_at_risk_customers
    FROM items JOIN buyers USING (order_id)
    GROUP BY category
)
SELECT category, n_items, item_value, n_customers, n_at_risk_customers, at_risk_item_value
FROM amounts JOIN people USING (category)
