-- The numeric features, one row per customer and column.
-- uses: customer_features
SELECT *
FROM (
    SELECT customer_unique_id, COLUMNS(* EXCLUDE (customer_unique_id, first_purchase, last_purchase))::DOUBLE
    FROM customer_features
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (customer_unique_id))))
