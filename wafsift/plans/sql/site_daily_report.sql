SELECT
    host_name, log_date, count(*) AS n_requests, count(DISTINCT nullif(client_ip, '')) AS n_clients,
    count(DISTINCT client_ip) FILTER (is_vps) AS vps_clients,
    count(*) FILTER (rule_hit = 1) AS rule_hits,
    count(DISTINCT (client_ip, window_start)) FILTER (is_anomaly) AS anomalous_windows
FROM logs_by_host
JOIN (SELECT log_id, is_vps FROM owned_logs) USING (log_id)
LEFT JOIN anomaly_scores USING (client_ip, host_name, window_start)
WHERE ts IS NOT NULL AND host_name IN (SELECT domain FROM active_ma_sites) GROUP BY ALL
