SELECT log_id, user_id FROM flat_logs
