SELECT client_ip, host_name, window_start, anomaly_score, threshold,
       anomaly_score > threshold AS is_anomaly
FROM anomaly_scores JOIN (
    SELECT window_start, quantile_cont(anomaly_score, 0.99) AS threshold
    FROM anomaly_scores GROUP BY ALL
) USING (window_start)
