SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
       log_id, ts, host_name, client_ip, user_id, is_vps, vps_provider
FROM owned_logs WHERE client_ip <> '' AND ts IS NOT NULL
QUALIFY on_active_site AND 1 = row_number() OVER (
    PARTITION BY time_bucket(INTERVAL 10 MINUTE, ts), client_ip ORDER BY ts, log_id)
