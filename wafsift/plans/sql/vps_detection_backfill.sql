SELECT run_id, ts, host_name, client_ip, user_id, is_vps, vps_provider
FROM job_runs JOIN owned_logs ON ts BETWEEN as_of - INTERVAL 10 MINUTE AND as_of
WHERE job_name = 'vps_detection' AND client_ip <> ''
QUALIFY row_number() OVER (PARTITION BY run_id, client_ip ORDER BY ts, log_id) = 1 AND on_active_site
