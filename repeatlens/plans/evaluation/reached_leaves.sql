-- The leaf that each customer reaches in every tree of both stored models, found by walking from the root.
-- uses: feature_cells
WITH RECURSIVE walk AS (
    SELECT customer_unique_id, model_name, tree_no, node_no FROM customer_features JOIN model_nodes ON node_no = 0
    UNION ALL
    SELECT customer_unique_id, model_name, tree_no, if(coalesce(value <= threshold, missing_left), left_no, right_no)
    FROM walk JOIN model_nodes USING (model_name, tree_no, node_no) JOIN feature_cells USING (customer_unique_id, feature)
)
SELECT customer_unique_id, model_name, tree_no, node_no, leaf_value
FROM walk JOIN model_nodes USING (model_name, tree_no, node_no)
WHERE feature = 'leaf'
