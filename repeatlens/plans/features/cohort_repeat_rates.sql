-- The share of each month's new customers who placed a second order within 30, 90 and 180 days.
-- uses: master_orders
WITH placements AS (
    SELECT customer_unique_id, min(order_purchase_timestamp) AS placed
    FROM master_orders
    WHERE customer_unique_id IS NOT NULL AND order_id IS NOT NULL
    GROUP BY customer_unique_id, order_id
), histories AS (
    SELECT times, unnest([30, 90, 180]) AS horizon_days
    FROM (SELECT list(placed ORDER BY placed) AS times FROM placements GROUP BY customer_unique_id)
), outcomes AS (
    SELECT date_trunc('month', times[1])::TIMESTAMP AS cohort_month, horizon_days,
        times[1] + to_days(horizon_days) AS deadline,
        deadline <= (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY FROM master_orders) AS observed,
        times[2] <= deadline AS returned
    FROM histories
)
SELECT cohort_month, horizon_days, count(*) AS n_customers, count(*) FILTER (observed) AS n_observed,
    count(*) FILTER (observed AND returned) AS n_returned, n_returned / nullif(n_observed, 0) AS repeat_rate
FROM outcomes
GROUP BY cohort_month, horizon_days
