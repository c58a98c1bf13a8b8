SELECT
    log_date, provider, count(*) AS n_requests, count(DISTINCT client_ip) AS n_clients,
    count(DISTINCT user_id) AS n_users, count(*) FILTER (rule_hit = 1) AS rule_hits,
    count(*) FILTER (status_code >= 400) / count(*) AS error_ratio
FROM owned_logs WHERE is_vps AND ts IS NOT NULL GROUP BY ALL
