WITH entered AS (
    SELECT * FROM campaign_sends WHERE customer_unique_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY sent_at, send_id) = 1
), outcomes AS (
    SELECT angle, emailed, count(order_no) > 0 AS returned, coalesce(sum(payment_value), 0) AS spend
    FROM entered LEFT JOIN (SELECT DISTINCT * FROM later_orders WHERE order_status = 'delivered') AS bought
        ON bought.customer_unique_id = entered.customer_unique_id
        AND ordered_at >= sent_at AND ordered_at < sent_at + INTERVAL 30 DAYS
    WHERE sent_at + INTERVAL 30 DAYS <= (SELECT max(ordered_at) FROM later_orders)
    GROUP BY entered.customer_unique_id, angle, emailed
), arms AS (
    SELECT angle, emailed, count(*) AS n, avg(returned::INT) AS rate, sum(spend)::DOUBLE / n AS mean_spend,
        (2 * n * rate + 3.8416 - 1.96 * sqrt(3.8416 + 4 * n * rate * (1 - rate))) / (2 * (n + 3.8416)) AS low,
        (2 * n * rate + 3.8416 + 1.96 * sqrt(3.8416 + 4 * n * rate * (1 - rate))) / (2 * (n + 3.8416)) AS high
    FROM outcomes GROUP BY angle, emailed
)
SELECT angle, coalesce(e.n, 0) AS n_emailed, coalesce(h.n, 0) AS n_held, e.rate AS rate_emailed, h.rate AS rate_held,
    e.rate - h.rate AS rate_uplift,
    rate_uplift - sqrt((e.rate - e.low) ** 2 + (h.high - h.rate) ** 2) AS uplift_low,
    rate_uplift + sqrt((e.high - e.rate) ** 2 + (h.rate - h.low) ** 2) AS uplift_high,
    e.mean_spend AS spend_emailed, h.mean_spend AS spend_held, e.mean_spend - h.mean_spend AS spend_uplift
FROM (FROM arms WHERE emailed) AS e FULL JOIN (FROM arms WHERE NOT emailed) AS h USING (angle)
