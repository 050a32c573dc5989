-- Shapley values from their definition: the worth of all 32 sets of inputs, each set numbered by its bits.
-- A leaf counts for a set if the customer passes the path's tests on the inputs in the set; the other tests scale it
-- by their share of the cover.
-- uses: feature_cells, explained_inputs
WITH RECURSIVE nodes AS (
    SELECT * FROM model_nodes WHERE model_name = 'repeat'
), ancestry AS (
    SELECT tree_no, node_no AS leaf_no, node_no FROM nodes WHERE feature = 'leaf'
    UNION ALL
    SELECT ancestry.tree_no, leaf_no, parent.node_no
    FROM ancestry JOIN nodes parent ON parent.tree_no = ancestry.tree_no AND ancestry.node_no IN (left_no, right_no)
), tests AS (
    SELECT child.tree_no, leaf_no, parent.feature, 1 << input_no AS input_bit, parent.threshold, parent.missing_left,
        child.node_no = parent.left_no AS goes_left, child.cover / parent.cover AS share
    FROM ancestry JOIN nodes child USING (tree_no, node_no)
    JOIN nodes parent ON parent.tree_no = child.tree_no AND child.node_no IN (parent.left_no, parent.right_no)
    JOIN explained_inputs ON explained_inputs.feature = parent.feature
), leaf_worths AS (
    SELECT tests.tree_no, leaf_no, known, leaf_value * product(if(known & input_bit = 0, share, 1)) AS worth
    FROM (SELECT *, unnest(range(32)) AS known FROM tests) AS tests
    JOIN nodes ON nodes.tree_no = tests.tree_no AND node_no = leaf_no
    GROUP BY tests.tree_no, leaf_no, known, leaf_value
), leaf_gains AS (
    SELECT without.tree_no, without.leaf_no, failed, input_no, sum(
        (if(added.known & failed = 0, added.worth, 0) - if(without.known & failed = 0, without.worth, 0))
        * factorial(bit_count(without.known)::INT) * factorial(4 - bit_count(without.known)::INT) / 120
    ) AS gain
    FROM (SELECT *, unnest(range(32)) AS failed FROM leaf_worths) AS without
    JOIN explained_inputs ON without.known & (1 << input_no) = 0
    JOIN leaf_worths added ON added.tree_no = without.tree_no AND added.leaf_no = without.leaf_no
        AND added.known = without.known + (1 << input_no)
    GROUP BY ALL
), failures AS (
    SELECT customer_unique_id, tree_no, leaf_no,
        bit_or(if(coalesce(value <= threshold, missing_left) = goes_left, 0, input_bit)) AS failed
    FROM feature_cells JOIN tests USING (feature)
    GROUP BY ALL
), totals AS (
    SELECT customer_unique_id, input_no, sum(gain) AS shap_value
    FROM failures JOIN leaf_gains USING (tree_no, leaf_no, failed)
    GROUP BY ALL
)
SELECT customer_unique_id, feature, value, coalesce(shap_value, 0) AS shap_value, (
    SELECT sum(leaf.leaf_value * leaf.cover / root.cover)
    FROM nodes leaf JOIN nodes root ON root.tree_no = leaf.tree_no AND root.node_no = 0
) AS base_value
FROM feature_cells JOIN explained_inputs USING (feature) LEFT JOIN totals USING (customer_unique_id, input_no)
