SELECT log_id, ts, ingested_at, client_ip, count(run_id) AS covering_runs,
       if(covering_runs = 0, 'not_covered', 'late') AS reason
FROM flat_logs LEFT JOIN (SELECT * FROM job_runs WHERE job_name = 'vps_detection')
    ON ts >= as_of - INTERVAL 10 MINUTE AND ts <= as_of
WHERE ts IS NOT NULL AND client_ip <> ''
GROUP BY log_id, ts, ingested_at, client_ip HAVING count(*) FILTER (ingested_at <= as_of) = 0
