SELECT ts, host_name, client_ip, user_id, is_vps, vps_provider FROM owned_logs
WHERE client_ip <> ''
  AND ts BETWEEN TIMESTAMP '2025-06-12 11:50:00' AND TIMESTAMP '2025-06-12 12:00:00'
QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY ts, log_id) = 1 AND on_active_site
