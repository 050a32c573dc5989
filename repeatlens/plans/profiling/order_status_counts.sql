-- Dated orders by status.
-- uses: dated_orders
SELECT order_status, count(*) AS n_rows, (row_number() OVER (ORDER BY count(*) DESC, order_status))::INT AS status_rank
FROM dated_orders
WHERE order_status IS NOT NULL
GROUP BY order_status
