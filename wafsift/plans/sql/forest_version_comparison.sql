WITH predicted AS (
    SELECT v.model_version, dir_trav, v.prediction, newest.prediction AS newest_prediction
    FROM traversal_training_set
    JOIN scores_by_forest v USING (log_id) JOIN forest_scores newest USING (log_id)
)
SELECT
    model_version,
    count(*) FILTER (dir_trav = 1 AND prediction = 1) AS true_positives,
    count(*) FILTER (dir_trav = 0 AND prediction = 1) AS false_positives,
    count(*) FILTER (dir_trav = 1 AND prediction = 0) AS false_negatives,
    count(*) FILTER (dir_trav = 0 AND prediction = 0) AS true_negatives,
    coalesce(avg((dir_trav = prediction)::INT), 0) AS accuracy,
    count(*) FILTER (prediction <> newest_prediction) AS n_changed,
    model_version = (SELECT max(model_version) FROM forest_trees) AS is_newest
FROM (SELECT DISTINCT model_version FROM forest_trees) LEFT JOIN predicted USING (model_version)
GROUP BY model_version
