WITH closed AS (
    SELECT run_id,
           date_trunc('hour', as_of) + to_minutes(minute(as_of) // window_minutes * window_minutes)
               AS window_end,
           window_end - to_minutes(window_minutes) AS window_start
    FROM job_runs WHERE window_minutes >= 1
)
SELECT run_id, window_start, window_end, strftime(window_start, '%Y%m%d_%H%M') AS label,
       count(ts) AS n_logs, count(DISTINCT nullif(client.ip, '')) AS n_clients
FROM closed LEFT JOIN waf_logs ON ts >= window_start AND ts < window_end GROUP BY ALL
