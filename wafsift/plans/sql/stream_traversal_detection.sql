SELECT
    log_id, ts, window_start, url_path, country, host_name, client_ip,
    rule_hit AS dir_trav_prediction, prediction AS forest_prediction
FROM flat_logs JOIN forest_scores USING (log_id)
