SELECT
    count(*) AS n_windows, max(percentile) AS threshold,
    count(*) FILTER (anomaly_score > percentile) AS n_flagged,
    count(*) FILTER (is_anomaly) AS n_flagged_stored
FROM (SELECT *, quantile_cont(anomaly_score, 0.99) OVER () AS percentile FROM anomaly_scores)
