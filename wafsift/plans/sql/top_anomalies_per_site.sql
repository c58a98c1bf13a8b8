SELECT
    host_name, log_date,
    row_number() OVER (
        PARTITION BY host_name, log_date ORDER BY anomaly_score DESC, client_ip, window_start
    )::INT AS score_rank,
    client_ip, window_start, anomaly_score, is_anomaly, top_metric
FROM scored_windows JOIN (
    SELECT client_ip, host_name, window_start,
           first(metric ORDER BY squared_error DESC, metric) AS top_metric
    FROM autoencoder_reconstruction GROUP BY ALL
) USING (client_ip, host_name, window_start)
QUALIFY score_rank <= 10
