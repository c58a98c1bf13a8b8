SELECT * FROM behavior_windows JOIN (
    SELECT client_ip, host_name, window_start,
           max(CASE WHEN ingested_at < TIMESTAMP '2025-06-03' THEN 1
                    WHEN ingested_at < TIMESTAMP '2025-06-11 00:03:00' THEN 2 ELSE 3 END) AS last_batch
    FROM windowed_logs GROUP BY ALL
) USING (client_ip, host_name, window_start)
