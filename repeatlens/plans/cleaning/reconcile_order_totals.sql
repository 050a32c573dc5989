-- The item and payment totals of every order that has either.
WITH items AS (
    SELECT order_id, coalesce(sum(price), 0)::DECIMAL(28, 2) AS total_item_value,
        coalesce(sum(freight_value), 0)::DECIMAL(28, 2) AS total_freight, count(order_item_id) AS n_items
    FROM (SELECT DISTINCT * FROM raw_order_items)
    GROUP BY order_id
), payments AS (
    SELECT order_id, coalesce(sum(payment_value), 0)::DECIMAL(28, 2) AS payment_value
    FROM (SELECT DISTINCT * FROM raw_payments)
    GROUP BY order_id
)
SELECT order_id, total_item_value, total_freight, n_items, payment_value,
    (payment_value - total_item_value - total_freight)::DECIMAL(30, 2) AS difference
FROM items FULL JOIN payments USING (order_id)
WHERE order_id IS NOT NULL
