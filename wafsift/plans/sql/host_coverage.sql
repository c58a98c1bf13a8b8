WITH names AS (
    SELECT host_name FROM logs_by_host
    UNION SELECT domain FROM active_ma_sites UNION SELECT domain FROM active_crm_sites
), kinds AS (
    SELECT host_name,
           CASE WHEN host_name IN (SELECT domain FROM active_ma_sites) THEN 'MA'
                WHEN host_name IN (SELECT domain FROM active_crm_sites) THEN 'CRM'
                ELSE 'none' END AS site_kind
    FROM names
)
SELECT
    host_name, site_kind, count(log_id) AS n_requests,
    count(DISTINCT nullif(client_ip, '')) AS n_clients,
    count(*) FILTER (rule_hit = 1) AS rule_hits, max(ts) AS last_seen
FROM kinds LEFT JOIN logs_by_host USING (host_name) GROUP BY ALL
