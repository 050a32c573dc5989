-- Every cell of the six raw tables as text, with null for a null or NaN.
-- uses: raw_columns
WITH cells (table_name, column_name, text) AS (
    SELECT 'raw_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_payments)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_reviews', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_reviews)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
)
SELECT table_name, column_name, true AS is_cell, if(data_type = 'double' AND text LIKE '%nan', NULL, text) AS text
FROM cells JOIN raw_columns USING (table_name, column_name)
