WITH classes AS (
    SELECT
        label::VARCHAR AS report_row,
        sum(n_rows) FILTER (actual = label AND predicted = label) AS correct,
        sum(n_rows) FILTER (actual = label)::BIGINT AS support,
        coalesce(correct / nullif(sum(n_rows) FILTER (predicted = label), 0), 0) AS p,
        coalesce(correct / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM (SELECT *, unnest([0, 1]) AS label FROM forest_confusion_matrix) GROUP BY label
), weighted AS (
    SELECT *, coalesce(support / nullif(sum(support) OVER (), 0), 0) AS w FROM classes
)
SELECT report_row, p AS "precision", r AS recall, f1, support FROM classes
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', sum(w * p), sum(w * r), sum(w * f1), sum(support)::BIGINT
FROM weighted
UNION ALL SELECT 'accuracy', sum(w * r), sum(w * r), sum(w * r), sum(support)::BIGINT FROM weighted
