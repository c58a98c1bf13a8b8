SELECT client_ip, host_name, window_start, model_version, anomaly_score, is_anomaly
FROM scored_windows
