SELECT order_no, bought.customer_unique_id, ordered_at, payment_value, send_id, angle
FROM later_orders AS bought LEFT JOIN (FROM campaign_sends WHERE emailed) AS sent
    ON sent.customer_unique_id = bought.customer_unique_id
    AND sent_at <= ordered_at AND ordered_at < sent_at + INTERVAL 30 DAYS
WHERE order_status = 'delivered'
QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY sent_at DESC, send_id) = 1
