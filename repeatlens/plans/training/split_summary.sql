-- The sizes of the stratified split, which do not depend on who is in it.
-- uses: customer_features
WITH classes AS (
    SELECT count(*) FILTER (repeat_purchase = 0) AS negatives, count(*) FILTER (repeat_purchase = 1) AS positives
    FROM customer_features
), splits (split, negatives, positives) AS (
    SELECT 'test', round(negatives / 5), round(positives / 5) FROM classes
    UNION ALL SELECT 'train', negatives - round(negatives / 5), positives - round(positives / 5) FROM classes
)
SELECT split, (negatives + positives)::BIGINT AS n_customers, positives::BIGINT AS n_positive,
    positives / nullif(negatives + positives, 0) AS positive_rate,
    if(split = 'train', negatives / nullif(positives, 0), NULL) AS positive_weight
FROM splits
