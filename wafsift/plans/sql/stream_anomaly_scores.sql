SELECT client_ip, host_name, window_start, total_requests, anomaly_score, is_anomaly
FROM scores_by_autoencoder
WHERE origin = 'stream' AND is_newest AND host_name IN (SELECT domain FROM active_ma_sites)
