SELECT log_id, url_path, rule_hit AS dir_trav_prediction FROM flat_logs
