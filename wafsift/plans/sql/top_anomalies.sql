SELECT
    row_number() OVER (ORDER BY anomaly_score DESC, client_ip, host_name, window_start)::INT
        AS score_rank,
    w.*, anomaly_score, anomaly_score > (SELECT threshold FROM anomaly_threshold) AS is_anomaly
FROM behavior_windows w JOIN anomaly_scores USING (client_ip, host_name, window_start)
QUALIFY score_rank <= 10
