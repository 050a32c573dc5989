-- Customers by repeat class.
-- uses: customer_features
SELECT repeat_purchase, count(*) AS n_customers, count(*) / sum(count(*)) OVER () AS share
FROM customer_features
GROUP BY repeat_purchase
