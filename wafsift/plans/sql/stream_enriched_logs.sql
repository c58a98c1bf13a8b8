SELECT log_id, ts, host_name, client_ip, asn, org, is_vps, user_id
FROM owned_logs WHERE on_active_site
