-- Rows, and rows beyond the distinct ones, per raw table.
SELECT 'raw_orders' AS table_name, count(*) AS n_rows, count(*) - count(DISTINCT t) AS n_duplicates FROM raw_orders t
UNION ALL SELECT 'raw_customers', count(*), count(*) - count(DISTINCT t) FROM raw_customers t
UNION ALL SELECT 'raw_order_items', count(*), count(*) - count(DISTINCT t) FROM raw_order_items t
UNION ALL SELECT 'raw_payments', count(*), count(*) - count(DISTINCT t) FROM raw_payments t
UNION ALL SELECT 'raw_reviews', count(*), count(*) - count(DISTINCT t) FROM raw_reviews t
UNION ALL SELECT 'raw_products', count(*), count(*) - count(DISTINCT t) FROM raw_products t
