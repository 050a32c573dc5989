-- The loss of both stored models after every ten trees.
-- uses: reached_leaves
WITH outputs AS (
    SELECT customer_unique_id, model_name, n_trees,
        sum(sum(leaf_value)) OVER (PARTITION BY customer_unique_id, model_name ORDER BY n_trees) AS output
    FROM (SELECT *, (tree_no // 10 + 1) * 10 AS n_trees FROM reached_leaves)
    GROUP BY customer_unique_id, model_name, n_trees
), losses AS (
    SELECT model_name, n_trees, CASE
        WHEN model_name = 'repeat' THEN -ln(abs(1 - repeat_purchase - 1 / (1 + exp(-output))))
        WHEN clv_target >= 0 THEN (output - ln(1 + clv_target)) ** 2
    END AS loss
    FROM outputs JOIN customer_features USING (customer_unique_id)
)
SELECT model_name, n_trees, count(loss) AS n_customers, avg(loss) AS loss
FROM (SELECT DISTINCT model_name, (tree_no // 10 + 1) * 10 AS n_trees FROM model_nodes)
LEFT JOIN losses USING (model_name, n_trees)
GROUP BY model_name, n_trees
