-- Every log's attack probability by every stored forest, walking each tree from its root.
WITH RECURSIVE nodes AS (
    SELECT
        tree_id, model_version, generate_subscripts(split_feature, 1) - 1 AS node,
        unnest(split_feature) AS feature, unnest(split_value) AS split,
        unnest(left_child) AS left_node, unnest(right_child) AS right_node,
        unnest(n_benign) AS benign, unnest(n_attack) AS attack
    FROM forest_trees
), walks AS (
    SELECT vector, unnest((SELECT list(tree_id) FROM forest_trees)) AS tree_id, 0 AS node
    FROM (SELECT DISTINCT vector FROM log_vectors)
    UNION ALL
    SELECT vector, tree_id, if(vector[feature + 1] <= split, left_node, right_node)
    FROM walks JOIN nodes USING (tree_id, node) WHERE feature <> -1
), means AS (
    SELECT vector, model_version, avg(attack / (benign + attack)) AS probability
    FROM walks JOIN nodes USING (tree_id, node) WHERE feature = -1 GROUP BY ALL
)
SELECT log_id, model_version, probability, (probability > 0.5)::INT AS prediction
FROM log_vectors JOIN means USING (vector)
