-- The records of each distinct CSV file; record 0 is the header. Splitting at quotes leaves the quoted text at the
-- even positions, so commas and line ends are separators only at the odd ones.
WITH marked AS (
    SELECT file_id, table_name, array_to_string(list_transform(
        string_split(regexp_replace(content, '^\x{FEFF}', ''), '"'),
        lambda part, i: if(i % 2 = 0, part, replace(regexp_replace(part, '\r?\n', chr(30), 'g'), ',', chr(31)))
    ), '"') AS text
    FROM (SELECT DISTINCT file_id, table_name, content FROM csv_files)
), files AS (
    SELECT file_id, table_name, list_transform(
        list_filter(string_split(text, chr(30)), lambda record: record <> ''),
        lambda record: list_transform(
            string_split(record, chr(31)),
            lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        )
    ) AS records,
    CASE table_name
        WHEN 'raw_orders' THEN [
            'order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at',
            'order_delivered_carrier_date', 'order_delivered_customer_date', 'order_estimated_delivery_date']
        WHEN 'raw_customers' THEN [
            'customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state']
        WHEN 'raw_order_items' THEN [
            'order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date', 'price', 'freight_value']
        WHEN 'raw_payments' THEN [
            'order_id', 'payment_sequential', 'payment_type', 'payment_installments', 'payment_value']
        WHEN 'raw_reviews' THEN [
            'review_id', 'order_id', 'review_score', 'review_comment_title', 'review_comment_message',
            'review_creation_date', 'review_answer_timestamp']
        WHEN 'raw_products' THEN [
            'product_id', 'product_category_name', 'product_photos_qty', 'product_weight_g', 'product_length_cm',
            'product_height_cm', 'product_width_cm']
    END AS expected
    FROM marked
), numbered AS (
    SELECT file_id, table_name, expected, records[1] AS header,
        coalesce(list_has_all(records[1], expected), false) AS file_loaded,
        unnest(range(greatest(len(records), 1))) AS record_no, unnest(records) AS fields
    FROM files
)
SELECT file_id, table_name, expected, file_loaded, record_no,
    record_no > 0 AND file_loaded AND len(fields) = len(header) AS accepted,
    list_transform(expected, lambda name: nullif(fields[list_position(header, name)], '')) AS texts,
    list_sort(list_filter(
        list_transform(header, lambda name, i: [name, fields[i]]),
        lambda pair: NOT list_contains(expected, pair[1]) AND pair[2] <> ''
    )) AS extras
FROM numbered
