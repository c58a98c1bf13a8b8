SELECT actual, predicted, count(log_id) AS n_rows
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells (actual, predicted)
LEFT JOIN (SELECT * FROM traversal_training_set JOIN forest_scores USING (log_id))
    ON dir_trav = actual AND prediction = predicted
GROUP BY ALL
