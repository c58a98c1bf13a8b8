SELECT
    host_name, user_id, count(*) AS n_requests, count(*) FILTER (is_vps) AS vps_requests,
    count(DISTINCT nullif(client_ip, '')) AS n_addresses,
    count(DISTINCT client_ip) FILTER (is_vps) AS vps_addresses,
    min(ts) FILTER (is_vps) AS first_vps_ts, max(ts) FILTER (is_vps) AS last_vps_ts
FROM owned_logs WHERE on_active_site AND user_id IS NOT NULL GROUP BY ALL HAVING bool_or(is_vps)
