SELECT log_id, client_ip, is_vps, vps_provider FROM owned_logs
