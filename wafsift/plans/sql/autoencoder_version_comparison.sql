SELECT
    m.model_version, m.ld, count(v.anomaly_score) AS n_windows, avg(v.anomaly_score) AS mean_score,
    count(*) FILTER (v.is_anomaly) AS n_flagged,
    count(*) FILTER (v.is_anomaly AND newest.is_anomaly) AS n_shared
FROM autoencoder_models m
LEFT JOIN scores_by_autoencoder v ON v.model_version = m.model_version AND origin = 'history'
LEFT JOIN anomaly_scores newest USING (client_ip, host_name, window_start)
GROUP BY ALL
