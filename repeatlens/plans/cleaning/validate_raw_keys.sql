-- How the child rows of each link match their parents.
WITH links (child_table, parent_table, key_column) AS (
    VALUES ('raw_orders', 'raw_customers', 'customer_id'), ('raw_order_items', 'raw_orders', 'order_id'),
        ('raw_payments', 'raw_orders', 'order_id'), ('raw_reviews', 'raw_orders', 'order_id'),
        ('raw_order_items', 'raw_products', 'product_id')
), keys (source, name, value) AS (
    SELECT 'raw_customers', 'customer_id', customer_id FROM raw_customers
    UNION ALL SELECT 'raw_orders', 'customer_id', customer_id FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'order_id', order_id FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'order_id', order_id FROM raw_order_items
    UNION ALL SELECT 'raw_payments', 'order_id', order_id FROM raw_payments
    UNION ALL SELECT 'raw_reviews', 'order_id', order_id FROM raw_reviews
    UNION ALL SELECT 'raw_order_items', 'product_id', product_id FROM raw_order_items
    UNION ALL SELECT 'raw_products', 'product_id', product_id FROM raw_products
), children AS (
    SELECT links.*, value, true AS is_child FROM links JOIN keys ON source = child_table AND name = key_column
), parents AS (
    SELECT links.*, value, count(*) AS n_parents
    FROM links JOIN keys ON source = parent_table AND name = key_column
    WHERE value IS NOT NULL
    GROUP BY ALL
), matches AS (
    SELECT * FROM children FULL JOIN parents USING (child_table, parent_table, key_column, value)
)
SELECT child_table, parent_table, key_column, count(is_child) AS n_rows,
    count(is_child) FILTER (value IS NULL) AS n_null_key,
    count(is_child) FILTER (value IS NOT NULL AND n_parents IS NULL) AS n_orphans,
    count(is_child) FILTER (n_parents = 1) AS n_single,
    count(is_child) FILTER (n_parents > 1) AS n_multiple,
    count(n_parents) FILTER (is_child IS NULL) AS n_unused_keys
FROM links LEFT JOIN matches USING (child_table, parent_table, key_column)
GROUP BY ALL
