-- Every product, with a category.
SELECT * REPLACE (coalesce(product_category_name, 'unknown') AS product_category_name) FROM raw_products
