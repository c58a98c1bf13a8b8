SELECT
    client_ip, host_name, window_start, count(*) AS total_requests,
    count(DISTINCT url_path) AS distinct_urls, count(*) FILTER (rule_hit = 1) AS rule_hits,
    count(*) FILTER (prediction = 1) AS forest_hits,
    count(*) FILTER (rule_hit = 1 OR prediction = 1) AS flagged
FROM windowed_logs JOIN forest_scores USING (log_id) GROUP BY ALL HAVING flagged > 0
