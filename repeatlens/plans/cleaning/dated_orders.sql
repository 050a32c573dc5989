-- Orders with a readable purchase time. A date is readable if printing it again gives the same text.
WITH texts AS (
    SELECT *, list_transform(
        [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
         order_estimated_delivery_date],
        lambda text: CASE WHEN strftime(try_strptime(text, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = text
            AND length(text) = 19 AND text >= '0001' THEN try_strptime(text, '%Y-%m-%d %H:%M:%S') END
    ) AS times
    FROM raw_orders
)
SELECT * EXCLUDE (times) REPLACE (
    times[1] AS order_purchase_timestamp, times[2] AS order_approved_at, times[3] AS order_delivered_carrier_date,
    times[4] AS order_delivered_customer_date, times[5] AS order_estimated_delivery_date
)
FROM texts
WHERE times[1] IS NOT NULL
