-- The customers from the highest probability down.
-- uses: repeat_scores
SELECT *, row_number() OVER (ORDER BY repeat_purchase_proba DESC, customer_unique_id) AS place, count(*) OVER () AS n
FROM repeat_scores
