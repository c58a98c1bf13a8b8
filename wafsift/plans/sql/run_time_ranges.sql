WITH ranges AS (
    SELECT run_id, range_kind, job_name,
           if(by_day, as_of::DATE::TIMESTAMP, as_of) + start_offset AS range_start,
           range_start + duration AS range_end, end_included
    FROM job_runs JOIN (VALUES
        ('traversal_training', 'attacks', true, INTERVAL '-5 days', INTERVAL '119:59:59.999999', true),
        ('traversal_training', 'benign', false, INTERVAL '-1 hour', INTERVAL '1 hour', true),
        ('traversal_detection', 'logs', true, INTERVAL '-1 day', INTERVAL '09:59:59.999999', true),
        ('recon_detection', 'logs', true, INTERVAL '-1 day', INTERVAL '00:04:59.999999', false),
        ('recon_training', 'logs', true, INTERVAL '-10 days', INTERVAL '23:59:59.999999', false),
        ('vps_detection', 'logs', false, INTERVAL '-10 minutes', INTERVAL '10 minutes', true)
    ) kinds (job_name, range_kind, by_day, start_offset, duration, end_included) USING (job_name)
)
SELECT ranges.*, count(ts) FILTER (end_included OR ts < range_end) AS n_logs
FROM ranges LEFT JOIN waf_logs ON ts >= range_start AND ts <= range_end GROUP BY ALL
