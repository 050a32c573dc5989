-- The size of each intermediate result of cleaning.
-- uses: master_orders
WITH delivered AS (
    SELECT * FROM clean_orders WHERE order_status = 'delivered'
), steps (step_no, step_name, n_rows) AS (
    SELECT 1, 'raw', count(*) FROM raw_orders
    UNION ALL SELECT 2, 'dated', count(*) FROM dated_orders
    UNION ALL SELECT 3, 'deduplicated', count(*) FROM clean_orders
    UNION ALL SELECT 4, 'delivered', count(*) FROM delivered
    UNION ALL SELECT 5, 'with_customers', count(*) FROM delivered LEFT JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 6, 'with_reviews', count(*) FROM master_orders
    UNION ALL SELECT 7, 'identified', count(customer_unique_id) FROM master_orders
    UNION ALL SELECT 8, 'customers', count(DISTINCT customer_unique_id) FROM master_orders
)
SELECT *, n_rows - lag(n_rows) OVER (ORDER BY step_no) AS row_change FROM steps
