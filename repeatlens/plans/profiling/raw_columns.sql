-- The columns of the six raw tables, with position and type.
WITH described AS (
    SELECT 'raw_orders' AS table_name, row_number() OVER () AS column_no, * FROM (DESCRIBE raw_orders)
    UNION ALL SELECT 'raw_customers', row_number() OVER (), * FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'raw_order_items', row_number() OVER (), * FROM (DESCRIBE raw_order_items)
    UNION ALL SELECT 'raw_payments', row_number() OVER (), * FROM (DESCRIBE raw_payments)
    UNION ALL SELECT 'raw_reviews', row_number() OVER (), * FROM (DESCRIBE raw_reviews)
    UNION ALL SELECT 'raw_products', row_number() OVER (), * FROM (DESCRIBE raw_products)
)
SELECT table_name, column_name, column_no::INT AS column_no,
    replace(lower(column_type), 'varchar', 'string') AS data_type
FROM described
