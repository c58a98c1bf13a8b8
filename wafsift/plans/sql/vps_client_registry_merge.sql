SELECT
    client_ip, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS n_requests,
    last(user_id ORDER BY ts, log_id) FILTER (user_id IS NOT NULL) AS last_user_id,
    is_vps, vps_provider
FROM owned_logs WHERE ts IS NOT NULL AND client_ip <> '' GROUP BY ALL
