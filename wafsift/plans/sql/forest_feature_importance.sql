WITH trees AS (
    SELECT *, [2 * b * n_attack[i] / (b + n_attack[i]) FOR b, i IN n_benign] AS gini,
           unnest(range(5)) AS number
    FROM forest_trees
), credits AS (
    SELECT tree_id, model_version, number, coalesce(list_sum([
        if(f = number, gini[i] - gini[left_child[i] + 1] - gini[right_child[i] + 1], 0)
        FOR f, i IN split_feature]), 0) AS credit
    FROM trees
), shares AS (
    SELECT *, credit / nullif(sum(credit) OVER (PARTITION BY tree_id), 0) AS share FROM credits
)
SELECT
    model_version,
    ['url_length', 'num_dots', 'num_slashes', 'num_traversals', 'ends_with_slash'][number + 1]
        AS feature,
    coalesce(avg(share), 0) AS importance,
    row_number() OVER (PARTITION BY model_version ORDER BY importance DESC, feature)::INT
        AS importance_rank
FROM shares GROUP BY model_version, number
