SELECT log_id, if(log_id IN (SELECT log_id FROM waf_logs), 'updated', 'inserted') AS action,
       delivery_id, ts, client_ip, country, url_path
FROM typed_logs
UNION ALL
SELECT log_id, 'kept', NULL, ts, client_ip, country, url_path
FROM flat_logs WHERE log_id NOT IN (SELECT log_id FROM typed_logs)
