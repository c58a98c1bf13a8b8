SELECT
    log_date, detector,
    count(*) FILTER (dir_trav = 1 AND verdict = 1) AS true_positives,
    count(*) FILTER (dir_trav = 0 AND verdict = 1) AS false_positives,
    count(*) FILTER (dir_trav = 1 AND verdict = 0) AS false_negatives,
    count(*) FILTER (dir_trav = 0 AND verdict = 0) AS true_negatives,
    coalesce(avg(dir_trav) FILTER (verdict = 1), 0) AS "precision",
    coalesce(avg(verdict) FILTER (dir_trav = 1), 0) AS recall
FROM (
    SELECT log_date, dir_trav, unnest(['rule', 'forest', 'either']) AS detector,
           unnest([rule_hit, prediction, rule_hit | prediction]) AS verdict
    FROM flat_logs JOIN forest_scores USING (log_id) WHERE ts IS NOT NULL AND dir_trav IS NOT NULL
) GROUP BY ALL
