SELECT
    w.* REPLACE (strftime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start), anomaly_score,
    anomaly_score > quantile_cont(anomaly_score, 0.99) OVER () AS is_anomaly
FROM detection_windows w JOIN scores_by_autoencoder USING (client_ip, host_name, window_start)
WHERE is_newest AND origin = 'run'
