-- The distinct dated orders of every status.
-- uses: dated_orders
SELECT DISTINCT * FROM dated_orders
