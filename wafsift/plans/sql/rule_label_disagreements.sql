SELECT
    if(rule_hit = 0, 'missed_by_rule', 'missed_by_firewall') AS kind, url_path, count(*) AS n_logs,
    count(DISTINCT nullif(client_ip, '')) AS n_clients, min(ts) AS first_seen, max(ts) AS last_seen
FROM flat_logs WHERE url_path IS NOT NULL AND rule_hit <> dir_trav GROUP BY ALL
